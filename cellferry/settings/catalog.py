"""Table metadata for a wide-column target: column families, key ranges and retention."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError, UnknownFamilyError, UnknownTableError
from cellferry.functions.keys import find_range_id
from cellferry.functions.literals import create_constant_df, lookup_by_table
from cellferry.runtime import collect_bounded
from cellferry.settings.layouts import MAX_TABLES, LoadSpec


def check_split_keys(split_keys: Sequence[str]) -> None:
    """Validate that split keys are non-empty and strictly increasing in UTF-8 byte order."""
    if any(low.encode() >= high.encode() for low, high in pairwise(["", *split_keys])):
        raise InvalidSettingsError("split keys must be non-empty and ascend strictly")


@dataclass(frozen=True)
class TargetTable:
    """The definition of a target table.

    Attributes:
        name: The table name.
        families: The existing column families. Loads never create one.
        split_keys: The start keys of key ranges 1 to n; range 0 covers keys below the first.
        max_versions: The maximum number of versions per cell that compaction retains.
        ttl_days: The retention period of a version, enforced by compaction; None means no expiry.
    """

    name: str
    families: Sequence[str] = ("cf",)
    split_keys: Sequence[str] = ()
    max_versions: int = 1
    ttl_days: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.families, str) or isinstance(self.split_keys, str):
            raise InvalidSettingsError(
                f"{self.name}: families and split_keys are lists"
            )
        object.__setattr__(self, "families", tuple(self.families))
        object.__setattr__(self, "split_keys", tuple(self.split_keys))
        check_split_keys(self.split_keys)
        if self.max_versions < 1:
            raise InvalidSettingsError(
                f"{self.name}: at least one version must be kept"
            )


class Catalog:
    """The table definitions of a target. Column expressions look them up by each row's ``table_name``."""

    def __init__(self, tables: Iterable[TargetTable] = ()) -> None:
        self._tables = {table.name: table for table in tables}

    @classmethod
    def from_frame(cls, tables: DataFrame) -> Catalog:
        """Build a catalog from a DataFrame with one row per target table."""
        return cls(
            TargetTable(
                row.table_name,
                row.families,
                row.split_keys,
                row.max_versions,
                row.ttl_days,
            )
            for row in collect_bounded(tables, "target tables", MAX_TABLES)
        )

    @classmethod
    def for_specs(cls, specs: Iterable[LoadSpec]) -> Catalog:
        """Build a minimal catalog for ``specs``, with one column family and one key range per table."""
        return cls(TargetTable(spec.table, [spec.family]) for spec in specs)

    def __iter__(self) -> Iterator[TargetTable]:
        return iter(self._tables.values())

    def __getitem__(self, table: str) -> TargetTable:
        if table not in self._tables:
            raise UnknownTableError(f"the target has no table {table!r}")
        return self._tables[table]

    def accepts(self, spec: LoadSpec) -> bool:
        """Return whether the table and column family in ``spec`` exist."""
        return spec.table in self._tables and spec.family in self[spec.table].families

    def require(self, spec: LoadSpec) -> None:
        """Raise if the table or column family in ``spec`` does not exist."""
        if spec.family not in self[spec.table].families:
            raise UnknownFamilyError(
                f"the target table {spec.table!r} has no family {spec.family!r}"
            )

    def setting(self, getter: Callable[[TargetTable], Any], data_type: str) -> Column:
        """Return a column with the result of ``getter`` for each row's table, or null for unknown tables."""
        return lookup_by_table({table.name: getter(table) for table in self}, data_type)

    @cached_property
    def listed(self) -> Column:
        """Whether the row's table exists in the target."""
        return F.col("table_name").isin(list(self._tables))

    @cached_property
    def refusal(self) -> Column:
        """The cell's rejection reason (``unknown_table`` or ``unknown_family``), or null if it is accepted."""
        families = self.setting(lambda table: table.families, "array<string>")
        return F.when(~self.listed, UnknownTableError.status).when(
            ~F.array_contains(families, F.col("family")), UnknownFamilyError.status
        )

    @cached_property
    def range_id(self) -> Column:
        """The ID of the key range containing ``row_key``, or 0 for unknown tables."""
        max_split_keys = max((len(table.split_keys) for table in self), default=0)
        return find_range_id(
            F.col("row_key"),
            self.setting(lambda table: table.split_keys, "array<string>"),
            max_split_keys,
        )

    def ranges(self, spark: SparkSession) -> DataFrame:
        """Return all key ranges, from ``start_key`` (inclusive) to ``end_key`` (exclusive); null is unbounded."""
        rows = [
            {
                "table_name": table.name,
                "range_id": range_id,
                "start_key": start,
                "end_key": end,
            }
            for table in self
            for range_id, (start, end) in enumerate(
                pairwise([None, *table.split_keys, None])
            )
        ]
        return create_constant_df(
            spark,
            rows,
            "table_name string, range_id int, start_key string, end_key string",
        )
