"""A wide-column target stored as a sequence of numbered snapshots, each listing folders of cell files.

Loads are append-only: each writes its own sorted files and publishes them by committing the next
snapshot, so its cost scales with the batch rather than the table. Readers resolve upserts across
the listed folders (merge-on-read), and compaction merges those folders. A snapshot is committed
with a single atomic rename, so readers see all of a load or none of it, even if a writer fails.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.errors import CommitConflictError, MissingInputError
from cellferry.operators.merge import (
    current_cells,
    current_cells_from_files,
    with_load_no,
)
from cellferry.runtime import bind_to_session, small_task_session
from cellferry.settings import Batch, Catalog, TargetTable
from cellferry.sinks.cell_files import list_table_folders
from cellferry.sources.cell_files import read_cell_files
from cellferry.workspace import Workspace

COMMIT_ATTEMPTS = 50

# Input bytes per scan task. Kept low because a stored cell takes only a few bytes and readers sort their input.
SCAN_BYTES = 4 << 20

_SNAPSHOTS_FOLDER = "target/snapshots"


@dataclass(frozen=True)
class Part:
    """A folder of cell files that belongs to the target.

    Attributes:
        path: Location of the files, which are immutable.
        table: The only table in the files, or None if there may be several.
        merged: Whether each cell occurs only once in the files.
        withdrawn: Rolled-back versions that readers must skip.
        load_no: Overrides the files' ``load_no`` if a conflicting commit occurred between writing and publishing.
        whole_records: Whether each cell is unique per version and ordinal, as when records are exploded into cells.
    """

    path: str
    table: str | None = None
    merged: bool = False
    withdrawn: tuple[int, ...] = ()
    load_no: int | None = None
    whole_records: bool = False


@dataclass(frozen=True)
class LedgerEntry:
    """A converted batch, recorded in the target's ledger once published.

    Attributes:
        table: The batch's table.
        data_date: The batch's data date.
        path: Location of its cell files.
        load_no: Tie-breaker between loads that wrote the same version.
        keys: The number of loaded keys, if counted.
        cells: The number of loaded cells, if counted.
        snapshot: The number of the snapshot that published it.
    """

    table: str
    data_date: str
    path: str
    load_no: int
    keys: int | None = None
    cells: int | None = None
    snapshot: int | None = None

    @property
    def batch(self) -> Batch:
        """The batch that was loaded."""
        return Batch(self.table, self.data_date)


@dataclass(frozen=True)
class Snapshot:
    """One committed state of the target.

    Attributes:
        number: Zero-based sequence number.
        tables: The table definitions in the catalog.
        parts: The folders that hold its cells.
        ledger: The batches published so far, in order.
        streams: Maps each streaming query ID to its ``load_no`` and last committed micro-batch ID (``increment``).
    """

    number: int = 0
    tables: tuple[TargetTable, ...] = ()
    parts: tuple[Part, ...] = ()
    ledger: tuple[LedgerEntry, ...] = ()
    streams: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        """Deserialize a snapshot from JSON."""
        data = json.loads(text)
        return cls(
            data["number"],
            tuple(TargetTable(**table) for table in data["tables"]),
            tuple(
                Part(**part | {"withdrawn": tuple(part["withdrawn"])})
                for part in data["parts"]
            ),
            tuple(LedgerEntry(**entry) for entry in data["ledger"]),
            data["streams"],
        )

    @property
    def catalog(self) -> Catalog:
        """The snapshot's tables as a :class:`Catalog`."""
        return Catalog(self.tables)

    @property
    def next_load_no(self) -> int:
        """The ``load_no`` for a new load, which wins ties against all published loads."""
        return self.number + 1

    def has_overtaken(self, entry: LedgerEntry) -> bool:
        """Return whether anything except loads of other batches was committed since ``entry`` was converted."""
        later_entries = [
            other for other in self.ledger if other.snapshot >= entry.load_no
        ]
        unrelated_commits = {other.snapshot for other in later_entries} - {
            other.snapshot for other in later_entries if other.batch == entry.batch
        }
        return len(unrelated_commits) < self.next_load_no - entry.load_no

    def narrowed_to(self, tables: str | Iterable[str] | None) -> Snapshot:
        """Return this snapshot pruned to the parts that may contain any of ``tables``. None keeps all parts."""
        if tables is None:
            return self
        table_names = {None, tables} if isinstance(tables, str) else {None, *tables}
        return replace(
            self, parts=tuple(part for part in self.parts if part.table in table_names)
        )


class Target:
    """A workspace's target store. Supports concurrent readers and writers."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark

    @classmethod
    def create(
        cls,
        workspace: Workspace,
        catalog: Iterable[TargetTable],
        cells_path: str | None = None,
    ) -> Target:
        """Create a target, either empty or referencing the Parquet files at ``cells_path`` without copying them."""
        target = cls(workspace)
        if not target._claim(
            Snapshot(
                tables=tuple(catalog), parts=(Part(cells_path),) if cells_path else ()
            )
        ):
            raise CommitConflictError(
                f"a target already exists in {workspace.path(_SNAPSHOTS_FOLDER)}"
            )
        return target

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Read the snapshot with the given number, defaulting to the latest."""
        if number is None:
            number = self._last_number()
        return Snapshot.from_json(self.workspace.read_note(_snapshot_folder(number)))

    def stored(
        self, table: str | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read all stored cell versions, optionally for a single table."""
        return self._read(
            (snapshot or self.snapshot()).narrowed_to(table).parts, table
        ).drop("file")

    def current(
        self, table: str | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read the current version and value of each cell. Cells that need no merging aren't shuffled."""
        parts = (snapshot or self.snapshot()).narrowed_to(table).parts
        merged_parts = [part for part in parts if part.merged or part.whole_records]
        unmerged_parts = [
            part for part in parts if not (part.merged or part.whole_records)
        ]
        if all(part.merged for part in parts) and len(
            {part.table for part in parts}
        ) == len(parts):
            return self._read(parts, table).drop("file")
        if not merged_parts:
            return current_cells(self._read(parts, table).drop("file"))
        return current_cells_from_files(
            self._read(merged_parts, table),
            self._read(unmerged_parts, table).drop("file"),
        )

    def publish(self, entries: Iterable[LedgerEntry]) -> list[LedgerEntry]:
        """Commit converted batches atomically and return their ledger entries.

        They win ties against all earlier commits, regardless of the order in which the files were written.
        """
        entries = list(entries)
        if not entries:
            return []

        def append_entries(base: Snapshot) -> Snapshot:
            parts = list(base.parts)
            ledger = list(base.ledger)
            for entry in entries:
                load_no = base.next_load_no if base.has_overtaken(entry) else None
                parts.append(
                    Part(entry.path, entry.table, merged=True, load_no=load_no)
                )
                ledger.append(
                    replace(
                        entry,
                        snapshot=base.number + 1,
                        load_no=load_no or entry.load_no,
                    )
                )
            return replace(base, parts=tuple(parts), ledger=tuple(ledger))

        return list(self.commit(append_entries).ledger[-len(entries) :])

    def rewrite(
        self,
        source_snapshot: Snapshot,
        write_fn: Callable[[str], object],
        merged: Callable[[str], bool] = lambda table: False,
        beside: Sequence[Part] = (),
        altered: Sequence[TargetTable] = (),
    ) -> str:
        """Replace the parts of ``source_snapshot`` with the cell files that ``write_fn(path)`` writes from them.

        ``merged`` returns whether each cell of a given table occurs only once in the new files. The same
        commit adds the parts in ``beside`` and the table definitions in ``altered``. Concurrently published
        loads are preserved. The old files aren't modified, so earlier snapshots remain readable.
        """
        path = self.workspace.replace("target/rewrites", write_fn)
        new_parts = [
            Part(folder, table, merged(table))
            for table, folder in list_table_folders(self.workspace, path).items()
        ]
        source_parts = set(source_snapshot.parts)

        def replace_parts(base: Snapshot) -> Snapshot:
            if not source_parts <= set(base.parts):
                raise CommitConflictError(
                    "the target was rewritten or rolled back during this rewrite"
                )
            remaining_parts = (part for part in base.parts if part not in source_parts)
            return replace(
                base,
                parts=(*new_parts, *beside, *remaining_parts),
                tables=tuple(Catalog([*base.tables, *altered])),
            )

        self.commit(replace_parts)
        return path

    def withdraw(self, version: int) -> Snapshot:
        """Soft-delete a version from all tables without rewriting any files.

        Its ledger entries are kept, so resuming doesn't restore the version; loading it again does.
        """

        def mark_withdrawn(base: Snapshot) -> Snapshot:
            parts = (
                replace(part, withdrawn=tuple(sorted({*part.withdrawn, version})))
                for part in base.parts
            )
            return replace(base, parts=tuple(parts))

        return self.commit(mark_withdrawn)

    def alter(self, table: TargetTable) -> Snapshot:
        """Add a table, or change its families, key ranges or retention."""
        return self.commit(
            lambda base: replace(base, tables=tuple(Catalog([*base.tables, table])))
        )

    def commit(self, update_fn: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Apply ``update_fn`` to the latest snapshot and commit the result, rebasing and retrying on conflict."""
        for _ in range(COMMIT_ATTEMPTS):
            base = self.snapshot()
            updated = replace(update_fn(base), number=base.number + 1)
            if self._claim(updated):
                return updated
        raise CommitConflictError(
            f"other writers were faster {COMMIT_ATTEMPTS} times in a row"
        )

    def _read(self, parts: Iterable[Part], table: str | None) -> DataFrame:
        """Read the cells in ``parts``, adding a hash of each cell's source file as ``file``.

        Each table is scanned separately to avoid skew. In a shared scan, Spark would pack one table's
        large files into a few tasks and leave the remaining tasks with the other tables' small files.
        """
        scan_groups: dict[Part, list[str]] = {}
        for part in parts:
            scan_groups.setdefault(replace(part, path="", merged=False), []).append(
                part.path
            )
        scan_session = small_task_session(self.spark, SCAN_BYTES)
        scans = [
            _exclude_withdrawn_versions(read_cell_files(scan_session, *paths), part)
            for part, paths in scan_groups.items()
        ]
        cells = reduce(
            DataFrame.unionByName,
            scans
            or [_exclude_withdrawn_versions(read_cell_files(scan_session), Part(""))],
        )
        cells = bind_to_session(cells, self.spark)
        return cells if table is None else cells.filter(F.col("table_name") == table)

    def _last_number(self) -> int:
        """Find the latest snapshot number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not self.workspace.exists(_snapshot_folder(number))

        if is_unused(0):
            raise MissingInputError(
                f"no target has been created in {self.workspace.path(_SNAPSHOTS_FOLDER)}"
            )
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)
            - 1
        )

    def _claim(self, snapshot: Snapshot) -> bool:
        return self.workspace.claim(
            _snapshot_folder(snapshot.number), json.dumps(asdict(snapshot))
        )


def _snapshot_folder(number: int) -> str:
    return f"{_SNAPSHOTS_FOLDER}/{number:08d}"


def _exclude_withdrawn_versions(cells: DataFrame, part: Part) -> DataFrame:
    # Multiple records for a key in the same file must be merged as if they came from different files.
    record_columns = (
        ["version", F.isnull("version"), "ordinal"] if part.whole_records else []
    )
    cells = cells.withColumn("file", F.xxhash64("_metadata.file_path", *record_columns))
    if part.load_no is not None:
        cells = with_load_no(cells, part.load_no)
    return (
        cells.filter(~F.col("version").isin(list(part.withdrawn)))
        if part.withdrawn
        else cells
    )
