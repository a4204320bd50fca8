"""Date and time arithmetic in UTC, independent of the session time zone.

Functions expect ``TimestampType`` columns. Convert date and ``TIMESTAMP_NTZ`` columns with :func:`as_utc_timestamp`.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    month,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from tallypost.functions.arguments import ColumnLike, as_column, as_operand
from tallypost.functions.numbers import floor_divide

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

MICROS_PER_PART = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}
MONTHS_PER_PART = {"month": 1, "quarter": 3, "year": 12}

# The Unix epoch fell on a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def as_utc(moment: date) -> datetime:
    """Convert a date or datetime to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def instant(moment: date) -> Column:
    """Build a timestamp literal. See :func:`as_utc` for how ``moment`` is interpreted."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))


def is_in_time_range(timestamp: ColumnLike, start: date, end: date) -> Column:
    """Check whether a timestamp is in ``[start, end)``, using a predicate that supports file skipping."""
    timestamp = as_column(timestamp)
    return (timestamp >= instant(start)) & (timestamp < instant(end))


def as_utc_timestamp(column: ColumnLike, data_type: DataType) -> Column:
    """Convert a date or ``TIMESTAMP_NTZ`` column to a timestamp, interpreting it as UTC."""
    column = as_column(column)
    if isinstance(data_type, DateType | TimestampNTZType):
        return from_utc_ntz(column.cast("timestamp_ntz"))
    return column


def to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: ColumnLike) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC wall-clock time to a timestamp."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch_ntz(), timestamp_ntz))


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(parts_since_epoch("day", timestamp).cast("int"))


def week_start(timestamp: ColumnLike) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return trunc(utc_date(timestamp), "week")


def parts_since_epoch(part: str, timestamp: ColumnLike) -> Column:
    """Return the index of the period (second, day, month, etc.) containing a timestamp. The epoch is in period 0."""
    if validate_date_part(part) in MONTHS_PER_PART:
        day = utc_date(timestamp)
        return floor_divide(
            (year(day) - EPOCH.year) * 12 + month(day) - 1, MONTHS_PER_PART[part]
        )
    micros = unix_micros(timestamp)
    if part == "week":
        micros = micros + _EPOCH_WEEKDAY * MICROS_PER_DAY
    return floor_divide(micros, MICROS_PER_PART[part])


def boundaries_between(part: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Count the ``part`` boundaries crossed between two timestamps. Weeks start on Monday.

    This is not elapsed time: 23:59:59.9 to 00:00:00.1 crosses a second, an hour and a day boundary.
    """
    return parts_since_epoch(part, end) - parts_since_epoch(part, start)


def add_interval(part: str, count: ColumnLike | int, timestamp: ColumnLike) -> Column:
    """Add ``count`` units of ``part`` to a timestamp. Month arithmetic clamps to the last day of the target month."""
    count = as_operand(count).cast("long")
    if validate_date_part(part) in MONTHS_PER_PART:
        return from_utc_ntz(
            timestamp_add("MONTH", count * MONTHS_PER_PART[part], to_utc_ntz(timestamp))
        )
    return timestamp_micros(unix_micros(timestamp) + count * MICROS_PER_PART[part])


def truncate_timestamp(part: str, timestamp: ColumnLike) -> Column:
    """Truncate ``timestamp`` to the start of the given date part."""
    origin = EPOCH - timedelta(days=_EPOCH_WEEKDAY) if part == "week" else EPOCH
    return add_interval(part, parts_since_epoch(part, timestamp), instant(origin))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def format_seconds(micros: ColumnLike) -> Column:
    """Format microseconds as seconds with six decimal places, such as ``0.500000``."""
    return (
        (as_column(micros).cast("decimal(20,0)") / MICROS_PER_SECOND)
        .cast("decimal(20,6)")
        .cast("string")
    )


def validate_date_part(part: str) -> str:
    """Return ``part`` if it is a supported date part, otherwise raise ``ValueError``."""
    if part not in MICROS_PER_PART and part not in MONTHS_PER_PART:
        raise ValueError(
            f"unknown date part {part!r}; use one of {[*MICROS_PER_PART, *MONTHS_PER_PART]}"
        )
    return part


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
