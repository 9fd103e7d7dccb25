"""Column expressions for data dates (``yyyyMMdd``) and the cell versions derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000


def as_data_date(date: Column) -> Column:
    """Format a date as ``yyyyMMdd`` regardless of the session time zone; null outside years 1 to 9999."""
    return F.when(
        F.year(date).between(1, 9999), F.replace(date.cast("string"), F.lit("-"))
    )


def data_date_to_version(data_date: Column) -> Column:
    """Convert a batch's data date to its cell version: midnight UTC in epoch milliseconds."""
    return (
        F.unix_date(F.to_date(F.to_timestamp_ntz(data_date, F.lit("yyyyMMdd")))).cast(
            "long"
        )
        * DAY_MILLIS
    )


def version_to_data_date(version: Column) -> Column:
    """Convert a cell version to its data date in UTC."""
    return as_data_date(
        F.date_from_unix_date(F.floor(version / DAY_MILLIS).cast("int"))
    )


def next_day(timestamp: Column) -> Column:
    """Return the exclusive end date of the daily window containing ``timestamp``."""
    return F.date_add(timestamp.cast("date"), 1)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "month")


def next_month(timestamp: Column) -> Column:
    """Return the exclusive end date of the monthly window containing ``timestamp``."""
    return F.add_months(month_start(timestamp), 1)
