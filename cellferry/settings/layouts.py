"""Per-table load settings, also exposed as column expressions for multi-table DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidSettingsError, UnknownTableError
from cellferry.functions.literals import lookup_by_table, quote_identifier
from cellferry.functions.text import count_fields, first_field, literal_pattern
from cellferry.runtime import collect_bounded
from cellferry.settings.batches import DateWindow, check_template

MAX_TABLES = 10_000

SLOTS_TYPE = "array<struct<field_no: int, qualifier: string>>"


def qualifier_slots(columns: Sequence[str]) -> list[dict[str, Any]]:
    """Return each non-key column with its field index, sorted in the byte order that cell files require."""
    slots = [
        {"field_no": field_no, "qualifier": name}
        for field_no, name in enumerate(columns)
        if field_no
    ]
    return sorted(slots, key=lambda slot: slot["qualifier"].encode())


@dataclass(frozen=True)
class LoadSpec:
    """Export, staging and load settings for one table.

    Attributes:
        table: The name of the target table.
        columns: The column names in export order. The first is the row key; the rest are qualifiers.
        family: The column family to write cells to.
        delimiter: The literal field delimiter, of any length.
        input_path: The path template for staged text, with ``{table}`` and ``{date}`` placeholders.
        output_path: The path template for cell files.
        months: The export lookback window in months.
        days: The lookback window in days, instead of ``months``. One month if neither is set.
        time_column: The source column that the window filters on.
        closed: The inclusive window bounds: ``neither``, ``left``, ``right`` or ``both``.
        statement: An export query with the bounds ``date_begin`` and ``date_end``.
        by_position: Whether to map the query's columns to ``columns`` by position instead of by name.
        order_by: Source columns that determine the latest row per key. If empty, the row whose
            formatted values sort highest is used.
        unique_key: Whether the source guarantees one row per key, which avoids one shuffle per load.
    """

    table: str
    columns: Sequence[str]
    family: str = "cf"
    delimiter: str = ","
    input_path: str = "staged/{table}/{date}"
    output_path: str = "cells/{table}/{date}"
    months: int | None = None
    days: int | None = None
    time_column: str | None = None
    closed: str = "neither"
    statement: str | None = None
    by_position: bool = False
    order_by: Sequence[str] = ()
    unique_key: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.columns, str) or isinstance(self.order_by, str):
            raise InvalidSettingsError(
                f"{self.table}: columns and order_by are lists of names"
            )
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "order_by", tuple(self.order_by))
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise InvalidSettingsError(
                f"{self.table}: columns must be distinct names, the key first"
            )
        if not self.delimiter:
            raise InvalidSettingsError(f"{self.table}: the delimiter is empty")

    def check_folders(self) -> None:
        """Validate that the path templates give each batch its own staging and output directories.

        Read-only jobs skip this check, so they work with any templates.
        """
        if self.input_path == self.output_path:
            raise InvalidSettingsError(
                f"{self.table}: staged text and cell files need folders of their own"
            )
        check_template(self.input_path)
        check_template(self.output_path)

    @property
    def key(self) -> str:
        """The name of the row key column."""
        return self.columns[0]

    @property
    def qualifiers(self) -> Sequence[str]:
        """The non-key columns, which are written as cells."""
        return self.columns[1:]

    @property
    def time(self) -> Column:
        """The source's event time column."""
        if self.time_column is None:
            raise InvalidSettingsError(f"{self.table}: this job needs a time_column")
        return F.col(quote_identifier(self.time_column))

    def window(self, data_date: str) -> DateWindow:
        """Return the lookback window for an export on ``data_date``."""
        return DateWindow.ending(data_date, self.months, self.days)


class Layouts:
    """Load settings for multiple tables.

    Column expressions look up settings by ``table_name`` and parse ``line`` where needed, so a
    single scan can process all tables. They evaluate to null for a table without settings.
    """

    def __init__(self, specs: Iterable[LoadSpec]) -> None:
        self._specs = {spec.table: spec for spec in specs}

    @classmethod
    def from_frame(cls, config_df: DataFrame) -> Layouts:
        """Build layouts from a settings DataFrame with one row per table to load."""
        return cls(
            LoadSpec(
                table=row.table_name,
                columns=row.qualifiers,
                family=row.family,
                delimiter=row.field_delimiter,
                input_path=row.input_path,
                output_path=row.output_path,
                months=row.window_months,
                days=row.window_days,
            )
            for row in collect_bounded(
                config_df, "tables with load settings", MAX_TABLES
            )
        )

    def __iter__(self) -> Iterator[LoadSpec]:
        return iter(self._specs.values())

    def __contains__(self, table: object) -> bool:
        return table in self._specs

    def __getitem__(self, table: str) -> LoadSpec:
        if table not in self._specs:
            raise UnknownTableError(f"table {table!r} has no load settings")
        return self._specs[table]

    def setting(self, getter: Callable[[LoadSpec], Any], data_type: str) -> Column:
        """Return a column with the result of ``getter`` for the settings of each row's table."""
        return lookup_by_table({spec.table: getter(spec) for spec in self}, data_type)

    @cached_property
    def configured(self) -> Column:
        """Whether the row's table has settings."""
        return F.col("table_name").isin(list(self._specs))

    @cached_property
    def family(self) -> Column:
        """The table's target column family."""
        return self.setting(lambda spec: spec.family, "string")

    @cached_property
    def delimiter(self) -> Column:
        """The table's literal delimiter."""
        return self.setting(lambda spec: spec.delimiter, "string")

    @cached_property
    def columns(self) -> Column:
        """The table's column names, starting with the row key."""
        return self.setting(lambda spec: spec.columns, "array<string>")

    @cached_property
    def width(self) -> Column:
        """The expected number of fields per line."""
        return self.setting(lambda spec: len(spec.columns), "int")

    @cached_property
    def slots(self) -> Column:
        """The table's :func:`qualifier_slots`."""
        return self.setting(lambda spec: qualifier_slots(spec.columns), SLOTS_TYPE)

    @cached_property
    def is_header(self) -> Column:
        """Whether the line equals the table's column names joined by its delimiter."""
        return F.col("line") == self.setting(
            lambda spec: spec.delimiter.join(spec.columns), "string"
        )

    @cached_property
    def key(self) -> Column:
        """The row key, taken from the line's first field."""
        return first_field(F.col("line"), self.delimiter)

    @cached_property
    def fields(self) -> Column:
        """The line split into an array of fields."""
        return F.split(
            "line",
            self.setting(lambda spec: literal_pattern(spec.delimiter), "string"),
            -1,
        )

    @cached_property
    def field_count(self) -> Column:
        """The number of fields in the line."""
        return count_fields(F.col("line"), self.delimiter)

    @cached_property
    def fault(self) -> Column:
        """The line's validation error (``blank``, ``empty_key`` or ``too_few``), or null if it is valid."""
        line = F.col("line")
        return (
            F.when(line == "", "blank")
            .when(line.startswith(self.delimiter), "empty_key")
            .when(self.field_count < self.width, "too_few")
        )
