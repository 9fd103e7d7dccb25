"""Batches, identified by table and data date, and the lookback windows that end on those dates."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.errors import InvalidArgumentError, InvalidSettingsError
from cellferry.functions.dates import DAY_MILLIS
from cellferry.functions.literals import lookup_by_table
from cellferry.runtime import collect_bounded

BATCH_KEY_COLUMNS = ("table_name", "data_date")


def parse_data_date(text: str | None) -> date:
    """Parse a ``yyyyMMdd`` date, requiring exactly eight ASCII digits and a valid calendar date."""
    if not isinstance(text, str) or not re.fullmatch("[0-9]{8}", text):
        raise InvalidArgumentError(f"a data date is written as yyyyMMdd, not {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidArgumentError(f"{text} is not a real date") from error


def data_date_version(data_date: str) -> int:
    """Return midnight UTC on the data date in epoch milliseconds."""
    return (parse_data_date(data_date) - date(1970, 1, 1)).days * DAY_MILLIS


def check_template(template: str) -> None:
    """Validate that a path template contains ``{date}``, so each date gets its own directory."""
    if "{date}" not in template:
        raise InvalidSettingsError(f"the folder template {template!r} lacks {{date}}")


def folder_name(table: str) -> str:
    """Escape a table name as a single path segment, preventing path traversal and hidden directories."""
    return re.sub(r"\A\.", "%2E", quote(table, safe="")) or "%"


@dataclass(frozen=True, order=True)
class Batch:
    """The unit of staging, loading and rerunning. Both fields are validated on construction."""

    table: str
    data_date: str

    def __post_init__(self) -> None:
        if not isinstance(self.table, str):
            raise InvalidArgumentError("a table name is required")
        parse_data_date(self.data_date)

    @classmethod
    def found_in(cls, df: DataFrame) -> list[Batch]:
        """Return the sorted distinct batches in ``df``. The result is bounded by the number of tables and dates."""
        return sorted(
            cls(*row)
            for row in collect_bounded(
                df.select(*BATCH_KEY_COLUMNS).distinct(), "batches"
            )
        )

    def __str__(self) -> str:
        return f"{self.table}/{self.data_date}"

    @property
    def version(self) -> int:
        """The cell version, derived from the data date so that a backfill never overrides newer data."""
        return data_date_version(self.data_date)

    def folder(self, template: str) -> str:
        """Substitute ``{table}`` and ``{date}`` in a path template. Used by both readers and writers."""
        check_template(template)
        return template.replace("{date}", self.data_date).replace(
            "{table}", folder_name(self.table)
        )

    def as_columns(self) -> dict[str, Column]:
        """Return the batch key as literal columns."""
        return {"table_name": F.lit(self.table), "data_date": F.lit(self.data_date)}


def in_batches(batches: Iterable[Batch]) -> Column:
    """Build a filter for rows in ``batches``. The first two predicates are pushed down to the scan."""
    dates_by_table: dict[str, list[str]] = {}
    for batch in batches:
        dates_by_table.setdefault(batch.table, []).append(batch.data_date)
    return (
        F.col("table_name").isin(list(dates_by_table))
        & F.col("data_date").isin(sorted(set().union(*dates_by_table.values())))
        & F.array_contains(
            lookup_by_table(dates_by_table, "array<string>"), F.col("data_date")
        )
    )


@dataclass(frozen=True)
class DateWindow:
    """The time interval from 00:00 on ``begin`` to 00:00 on ``end``."""

    begin: date
    end: date

    @classmethod
    def ending(
        cls, data_date: str, months: int | None = None, days: int | None = None
    ) -> DateWindow:
        """Create a lookback window of ``months`` or ``days`` ending on a data date; one month by default.

        If the start month is too short, the start date is clamped to its last day.
        """
        end = parse_data_date(data_date)
        lookbacks = [length for length in (months, days) if length is not None]
        if len(lookbacks) > 1 or any(length < 1 for length in lookbacks):
            raise InvalidSettingsError(
                f"look back by a positive number of months or of days: {months=}, {days=}"
            )
        try:
            return cls(
                end - timedelta(days) if days else _subtract_months(end, months or 1),
                end,
            )
        except (OverflowError, ValueError) as error:
            raise InvalidSettingsError(
                f"the window ending on {data_date} starts before the year 1"
            ) from error


def _subtract_months(day: date, months: int) -> date:
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )
