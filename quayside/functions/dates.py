"""Helpers for dates and timezone-naive timestamps. All timestamps in the library are interpreted as UTC."""

import json
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, make_dt_interval, to_date, trunc


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return lit(timestamp and to_naive_utc(timestamp).isoformat(" ")).cast(
        "timestamp_ntz"
    )


def date_array(dates: Collection[date]) -> Column:
    """Return ``dates`` as a single sorted array literal."""
    return from_json(lit(json.dumps(sorted(dates), default=str)), "array<string>").cast(
        "array<date>"
    )


def is_in_dates(date_col: Column, dates: Collection[date | None]) -> Column:
    """Return whether ``date_col`` is in ``dates``, with null matching ``None``."""
    is_listed = date_col.isin([value for value in dates if value is not None])
    return (
        date_col.isNull() | is_listed
        if None in dates
        else date_col.isNotNull() & is_listed
    )


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def week_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(column), "week")


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return make_dt_interval(lit(0), lit(hours))
