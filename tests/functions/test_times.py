"""Tests for date and time arithmetic, which must use UTC even though the test session does not."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.types import DateType

from tallypost.functions.times import (
    add_interval,
    as_utc_timestamp,
    boundaries_between,
    format_seconds,
    truncate_timestamp,
    to_utc_ntz,
)

END_OF_WEEK_AND_YEAR = datetime(2023, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


@pytest.mark.parametrize(
    "part",
    [
        "millisecond",
        "second",
        "minute",
        "hour",
        "day",
        "week",
        "month",
        "quarter",
        "year",
    ],
)
def test_boundaries_between_counts_one_microsecond_crossing(evaluate, part):
    timestamp = END_OF_WEEK_AND_YEAR
    microsecond = timedelta.resolution
    rows = [
        (timestamp, timestamp + microsecond),
        (timestamp + microsecond, timestamp),
        (timestamp - microsecond, timestamp),
        (timestamp, None),
    ]
    assert evaluate(
        boundaries_between(part, "a", "b"), "a timestamp, b timestamp", rows
    ) == [1, -1, 0, None]


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        ("second", utc(1969, 11, 20, 1, 10, 5)),
        ("hour", utc(1969, 11, 20, 1)),
        ("day", utc(1969, 11, 20)),
        ("week", utc(1969, 11, 17)),
        ("quarter", utc(1969, 10, 1)),
    ],
)
def test_truncate_timestamp_rounds_down_before_epoch(evaluate, part, expected):
    assert evaluate(
        truncate_timestamp(part, "at"),
        "at timestamp",
        [utc(1969, 11, 20, 1, 10, 5, 500_000)],
    ) == [expected]


def test_adding_month_preserves_time_and_clamps_to_month_end(evaluate):
    timestamps = [utc(2025, 1, 31, 1), utc(2024, 1, 31, 1), utc(2025, 3, 1, 1), None]
    expected = [utc(2025, 2, 28, 1), utc(2024, 2, 29, 1), utc(2025, 4, 1, 1), None]
    assert (
        evaluate(add_interval("month", 1, "at"), "at timestamp", timestamps) == expected
    )


def test_date_and_timestamp_ntz_conversions_use_utc(evaluate):
    assert evaluate(
        as_utc_timestamp("day", DateType()), "day date", [date(2025, 3, 9)]
    ) == [utc(2025, 3, 9)]
    assert evaluate(to_utc_ntz("at"), "at timestamp", [utc(2025, 3, 9, 2, 30)]) == [
        datetime(2025, 3, 9, 2, 30)
    ]


def test_format_seconds_uses_six_decimal_places(evaluate):
    expected = ["0.000000", "0.000001", "1750000000.500000"]
    assert (
        evaluate(format_seconds("micros"), "micros long", [0, 1, 1_750_000_000_500_000])
        == expected
    )


def test_add_interval_rejects_unknown_date_part(spark):
    with pytest.raises(ValueError, match="fortnight"):
        add_interval("fortnight", 1, "at")
