"""Directory layout of a loader's shared workspace, with atomic folder replacement.

Spark writes to a private temporary directory first. A single rename then commits it as the folder's next
*revision*, such as ``staged/payees/20191101/rev-000002-<id>``, and readers use the latest revision.
Replacement is therefore atomic, active readers keep their files, and data written by an earlier
run or another tool is never deleted. For external programs, the ``_CURRENT`` file next to the revisions
points to the latest one. Revisions of a file such as ``payees.txt`` are stored in ``payees.txt.revisions``.

External programs may *upload* plain files to the same paths. Each revision records the uploads it
supersedes, so precedence never depends on comparing timestamps.

Requires a file system with atomic directory renames, such as HDFS.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError, MissingInputError
from cellferry.runtime import run_in_parallel, get_checkpoint_dir
from cellferry.settings import Batch

BATCH_FOLDER = "batch"

_POINTER_FILE = "_CURRENT"
_REPLACED_FILE = "_REPLACED.json"
_EMPTY_LABEL = "~"
_REVISION_PATTERN = re.compile(r"rev-([0-9]{6,})-[0-9a-f]{16}")


class ListingEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool
    size: int
    modified: int
    path: str

    @property
    def identity(self) -> tuple[str, int, int]:
        """Fingerprint that distinguishes an uploaded file from a later upload with the same name."""
        return self.name, self.size, self.modified


def make_partition_column(label: Column, non_null_column: str) -> Column:
    """Wrap ``label`` in a partition column expression that Catalyst cannot constant-fold.

    Spark drops a constant partition column from the sort, then finds the ordering insufficient and
    replaces it, silently writing unsorted files. ``non_null_column`` is any non-null string column.
    """
    return F.when(F.octet_length(non_null_column) >= 0, label)


def encode_partition_label(column: str) -> Column:
    """URL-encode a column as ASCII partition labels. Empty strings get a placeholder, as Spark treats them as null."""
    return F.expr(f"if({column} = '', '{_EMPTY_LABEL}', url_encode({column}))")


def decode_partition_label(label: str) -> str:
    """Reverse :func:`encode_partition_label` and Spark's partition path escaping."""
    return "" if label == _EMPTY_LABEL else unquote_plus(unquote(label))


def make_batch_partition_column(non_null_column: str) -> Column:
    """Build the leading partition column required by :meth:`Workspace.replace_batches`."""
    return make_partition_column(
        F.expr("concat(data_date, hex(table_name))"), non_null_column
    )


class Workspace:
    """A root folder against which folder templates are resolved.

    Absolute templates are allowed, as long as they stay on the root's file system.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(root).getFileSystem(hadoop_conf)
        self._root = self._files.makeQualified(self._new_path(root))
        self.root: str = self._root.toString()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Return a new, empty workspace under the cluster's checkpoint directory."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/cellferry-{uuid.uuid4().hex}")

    def path(self, folder: str) -> str:
        """Return the full path of a folder."""
        return self._resolve(folder).toString()

    def uri(self, folder: str) -> str:
        """Return the full path, URI-encoded to match a scan's ``_metadata.file_path``."""
        return self._resolve(folder).toUri().toString()

    def exists(self, folder: str) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._resolve(folder))

    def entries(self, folder: str) -> list[ListingEntry]:
        """List a folder's non-hidden entries. Returns the file itself for a file and an empty list for a missing path."""
        path = self._resolve(folder)
        if not self._files.exists(path):
            return []
        statuses = (
            (status.getPath(), status) for status in self._files.listStatus(path)
        )
        return [
            ListingEntry(
                name,
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
                path.toString(),
            )
            for path, status in statuses
            if not (name := path.getName()).startswith(("_", "."))
        ]

    def has_rows(self, folder: str) -> bool:
        """Return whether a folder's Parquet files contain any rows. Reads only footers, so no Spark job runs."""
        return any(self._row_count(file.path) for file in self._plain_files(folder))

    def revisions(self, folder: str) -> list[str]:
        """Return the paths of a folder's revisions, oldest first."""
        return [
            entry.path
            for _, entry in _sort_numbered_entries(self.entries(self._home(folder)))
        ]

    def current(self, folder: str) -> str:
        """Return the path of a folder's latest revision."""
        revisions = self.revisions(folder)
        if not revisions:
            raise MissingInputError(f"nothing has been written to {self.path(folder)}")
        return revisions[-1]

    def uploads(self, folder: str) -> list[str]:
        """Return the paths of externally uploaded files that no revision has superseded."""
        files, replaced = self._plain_files(folder), set()
        if (
            files
            and (revisions := self.revisions(folder))
            and self.exists(f"{revisions[-1]}/{_REPLACED_FILE}")
        ):
            replaced = set(
                map(tuple, json.loads(self._read(f"{revisions[-1]}/{_REPLACED_FILE}")))
            )
        return [file.path for file in files if file.identity not in replaced]

    def replace(
        self, folder: str, write_fn: Callable[[str], object], subfolder: str = ""
    ) -> str:
        """Commit the output of ``write_fn(path)``, or a subfolder of it, as a revision of ``folder``. Return its path."""
        with self._draft() as temp_dir:
            write_fn(temp_dir)
            return self._install(f"{temp_dir}/{subfolder}", folder)

    def replace_batches(
        self,
        get_template: Callable[[str], str],
        write_fn: Callable[[str], object],
        expected_batches: Iterable[Batch] = (),
    ) -> dict[Batch, str]:
        """Replace the folders of multiple batches with the output of a single Spark job.

        Args:
            get_template: Returns the folder template for a table name.
            write_fn: Writes all batches to a path, partitioned first by :func:`make_batch_partition_column`.
            expected_batches: Batches that get an empty revision if ``write_fn`` writes no rows for them.

        Returns:
            The new revision path of each replaced batch. Other batches are unchanged.
        """
        with self._draft() as temp_dir:
            write_fn(temp_dir)
            written = {
                _parse_batch_folder(entry.name): f"{temp_dir}/{entry.name}"
                for entry in self.entries(temp_dir)
            }
            batches = sorted({*written, *expected_batches})
            folders = [batch.folder(get_template(batch.table)) for batch in batches]
            if len(set(folders)) < len(folders):
                raise InvalidSettingsError(
                    "tables that share a folder template need {table} in it"
                )
            source_dirs = [
                written.get(batch, f"{temp_dir}/empty-{index}")
                for index, batch in enumerate(batches)
            ]
            commit_tasks = (
                partial(self._install, source, target)
                for source, target in zip(source_dirs, folders)
            )
            return dict(zip(batches, run_in_parallel(self.spark, *commit_tasks)))

    def read_note(self, folder: str) -> str:
        """Read the metadata that :meth:`claim` wrote to a folder."""
        return self._read(f"{folder}/note.json")

    def claim(self, folder: str, metadata: str) -> bool:
        """Atomically create ``folder`` with a metadata file. Returns True for exactly one of any concurrent writers."""
        destination = self._resolve(folder)
        if self._files.exists(destination):
            return False
        with self._draft() as temp_dir:
            self._write(f"{temp_dir}/note.json", metadata)
            self._files.mkdirs(destination.getParent())
            source = self._resolve(temp_dir)
            # If another writer won the race, the rename either fails or moves temp_dir inside the destination.
            renamed = self._files.rename(source, destination)
            return renamed and not self._files.exists(
                self._new_path(destination, source.getName())
            )

    def _resolve(self, folder: str):
        return self._new_path(self._root, folder)

    def _read(self, file: str) -> str:
        stream = self._files.open(self._resolve(file))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write(self, file: str, text: str) -> None:
        stream = self._files.create(self._resolve(file))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _row_count(self, file: str) -> int:
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._resolve(file), self._files.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def _plain_files(self, folder: str) -> list[ListingEntry]:
        return [entry for entry in self.entries(folder) if not entry.is_folder]

    def _home(self, folder: str) -> str:
        """Return the revisions directory: the folder itself, or for a file a sibling, keeping its path free for uploads."""
        sibling_dir = f"{folder.rstrip('/')}.revisions"
        is_file = (
            PurePosixPath(folder).suffix
            or self._files.isFile(self._resolve(folder))
            or self.exists(sibling_dir)
        )
        return sibling_dir if is_file else folder

    @contextmanager
    def _draft(self) -> Iterator[str]:
        """Yield a unique temporary directory path and delete anything left there on exit."""
        temp_dir = self._resolve(f"_drafts/{uuid.uuid4().hex}")
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _install(self, temp_dir: str, folder: str) -> str:
        """Commit ``temp_dir`` as the next revision of ``folder``. The revision is empty if ``temp_dir`` is missing."""
        source = self._resolve(temp_dir)
        revisions_dir = self._home(folder)
        if not self._files.exists(source):
            self._files.mkdirs(source)
        if files := self._plain_files(folder):
            self._write(
                f"{temp_dir}/{_REPLACED_FILE}",
                json.dumps([file.identity for file in files]),
            )
        latest_number = max(
            (
                number
                for number, _ in _sort_numbered_entries(self.entries(revisions_dir))
            ),
            default=0,
        )
        revision = self._resolve(
            f"{revisions_dir}/rev-{latest_number + 1:06d}-{uuid.uuid4().hex[-16:]}"
        )
        self._files.mkdirs(revision.getParent())
        if not self._files.rename(source, revision):
            raise OSError(f"could not create {revision.toString()}")
        self._write(f"{revisions_dir}/{_POINTER_FILE}", revision.getName())
        return revision.toString()


def _sort_numbered_entries(
    entries: Iterable[ListingEntry],
) -> list[tuple[int, ListingEntry]]:
    matches = (
        (_REVISION_PATTERN.fullmatch(entry.name), entry)
        for entry in entries
        if entry.is_folder
    )
    return sorted((int(match[1]), entry) for match, entry in matches if match)


def _parse_batch_folder(partition_folder: str) -> Batch:
    label = partition_folder.removeprefix(f"{BATCH_FOLDER}=")
    return Batch(bytes.fromhex(label[8:]).decode(), label[:8])
