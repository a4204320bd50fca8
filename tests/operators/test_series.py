"""Tests for integer series, date spines and small lookup queries."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallypost.operators.lookups import (
    RowLimitExceeded,
    column_values,
    columns_as_dict,
    single_value,
    top_values,
)
from tallypost.operators.series import date_spine, generate_series, intervals_between
from tests.comparing import collect_sorted_rows
from tests.made_up import at


@pytest.fixture(scope="module")
def letters(frame):
    return frame(
        "position int, letter string", enumerate(["b", "b", None, None, "a", "a", "c"])
    )


def test_generate_series_runs_from_one_to_inclusive_upper_bound(spark):
    assert collect_sorted_rows(generate_series(spark, 3)) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="positive"):
        generate_series(spark, 0)


def test_intervals_between_counts_boundaries_crossed(spark):
    assert intervals_between(spark, "month", date(2025, 1, 31), date(2025, 2, 1)) == 1
    assert (
        intervals_between(spark, "day", datetime(2025, 1, 1, 23), date(2025, 1, 10))
        == 9
    )


def test_date_spine_excludes_end_and_offsets_each_row_from_start(spark):
    months_df = date_spine(spark, "month", date(2025, 1, 31), date(2025, 4, 30))
    assert months_df.dtypes == [("date_month", "date")]
    assert collect_sorted_rows(months_df) == [
        (date(2025, 1, 31),),
        (date(2025, 2, 28),),
        (date(2025, 3, 31),),
    ]
    assert collect_sorted_rows(date_spine(spark, "hour", at(), at(7_200))) == [
        (at(),),
        (at(3_600),),
    ]


def test_top_values_breaks_ties_by_value_with_nulls_last(letters):
    assert collect_sorted_rows(top_values(letters, "letter", 3)) == [
        (1, "a", 2),
        (2, "b", 2),
        (3, None, 2),
    ]


def test_column_values_supports_filter_order_and_limit(letters):
    assert column_values(letters, "letter", where="position > 0") == [
        "a",
        None,
        "b",
        "c",
    ]
    assert column_values(
        letters, "letter", order_by=[F.max("position").desc()], limit=2
    ) == ["c", "a"]


def test_single_value_returns_default_only_for_empty_input(letters):
    assert single_value(letters.orderBy(desc("position"))) == 6
    assert (
        single_value(letters.filter("position = 2").select("letter"), default="none")
        is None
    )
    assert single_value(letters.filter("false"), default="none") == "none"


def test_columns_as_dict_returns_all_rows_or_raises_above_limit(letters):
    assert columns_as_dict(letters.filter("position > 4"), 2) == {
        "position": (5, 6),
        "letter": ("a", "c"),
    }
    with pytest.raises(RowLimitExceeded):
        columns_as_dict(letters, max_rows=6)
