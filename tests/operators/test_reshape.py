"""Tests for column selection, unions, pivots and deduplication."""

import operator

import pytest
from pyspark.sql.functions import col, expr, sum_distinct, when

from tallypost.operators.columns import (
    columns_except,
    group_by_leading,
    nullify_empty_text,
    star,
)
from tallypost.operators.dedupe import deduplicate
from tallypost.operators.lookups import RowLimitExceeded
from tallypost.operators.ordered import ascending, descending
from tallypost.operators.reshape import pivot_columns, pivot_discovered, unpivot
from tallypost.operators.union import union_aligned
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def shirts(frame):
    rows = [
        ("S", "red", 2),
        ("S", "red", 2),
        ("S", "sky's blue", 3),
        ("M", "red", 5),
        (None, None, 7),
    ]
    return frame("size string, colour string, price long", rows)


def test_star_excludes_columns_by_full_name_ignoring_case(frame):
    df = frame("id long, `a.b` string, parent_id long", [(1, "x", 2)])
    assert columns_except(df, ["ID", "unknown"]) == ["a.b", "parent_id"]
    assert df.select(*star(df, ["id"], prefix="<", suffix=">")).columns == [
        "<a.b>",
        "<parent_id>",
    ]
    assert star(df, df.columns) == []


def test_star_selects_one_side_of_join_by_alias(frame):
    df = frame("id long, parent_id long", [(1, None), (2, 1)])
    joined_df = df.alias("child").join(
        df.alias("parent"), expr("child.parent_id = parent.id")
    )
    assert joined_df.select(*star(df, alias="parent")).collect() == [(1, None)]


def test_only_empty_text_becomes_null(frame):
    df = frame("id long, text string", [(0, ""), (1, " "), (2, "NA")])
    assert collect_sorted_rows(nullify_empty_text(df)) == [
        (0, None),
        (1, " "),
        (2, "NA"),
    ]


def test_grouping_by_leading_columns(shirts):
    assert collect_sorted_rows(group_by_leading(shirts, 1).count()) == [
        ("M", 1),
        ("S", 3),
        (None, 1),
    ]
    with pytest.raises(ValueError, match="4 of 3"):
        group_by_leading(shirts, 4)


def test_pivot_counts_by_default_and_returns_zero_for_no_match(shirts):
    pivoted_df = shirts.groupBy("size").agg(
        *pivot_columns("colour", ["red", "sky's blue"], slug_names=True)
    )
    assert pivoted_df.columns == ["size", "red", "skys_blue"]
    assert collect_sorted_rows(pivoted_df) == [("M", 1, 0), ("S", 2, 1), (None, 0, 0)]


def test_pivots_combine_custom_aggregates_and_comparisons_in_one_aggregation(shirts):
    pivoted_df = shirts.agg(
        *pivot_columns(
            "colour",
            ["red"],
            aggregate=sum_distinct,
            then=col("price"),
            suffix="_prices",
        ),
        *pivot_columns("price", [2, 5], compare=operator.gt, prefix="over_"),
    )
    assert pivoted_df.first().asDict() == {"red_prices": 7, "over_2": 3, "over_5": 1}


def test_dynamic_pivot_merges_values_with_same_column_name(shirts):
    pivoted_df = pivot_discovered(
        shirts, ["size"], "colour", when(col("colour").isNotNull(), "any.colour")
    )
    assert pivoted_df.columns == ["size", "any.colour"]
    assert collect_sorted_rows(pivoted_df) == [("M", 1), ("S", 3), (None, 0)]


def test_dynamic_pivot_rejects_names_differing_only_in_case(frame):
    with pytest.raises(ValueError, match="only in case"):
        pivot_discovered(
            frame("size string, colour string", [("S", "red"), ("S", "Red")]),
            ["size"],
            "colour",
        )


def test_dynamic_pivot_raises_instead_of_truncating_at_max_columns(shirts):
    with pytest.raises(RowLimitExceeded):
        pivot_discovered(shirts, ["size"], "colour", max_columns=1)


def test_unpivot_preserves_nulls_and_casts_values_to_string(frame):
    df = frame(
        "id long, flag boolean, note string, count int, secret string",
        [(1, True, None, 3, "x")],
    )
    unpivoted_df = unpivot(
        df, ["id"], ["SECRET"], field_name="property", value_name="text"
    )
    assert unpivoted_df.columns == ["id", "property", "text"]
    assert collect_sorted_rows(unpivoted_df) == [
        (1, "count", "3"),
        (1, "flag", "true"),
        (1, "note", None),
    ]


def test_union_aligns_by_name_and_casts_to_first_seen_type(frame):
    inputs = {
        "a": frame("id string, x int", [("one", 1)]),
        "b": frame("y int, ID long", [(2, 20), (3, None)]),
    }
    union_df = union_aligned(
        inputs, where="id IS NOT NULL", column_types={"Y": "double"}
    )
    assert union_df.dtypes == [
        ("source_table", "string"),
        ("id", "string"),
        ("x", "int"),
        ("y", "double"),
    ]
    assert collect_sorted_rows(union_df) == [
        ("a", "one", 1, None),
        ("b", "20", None, 2.0),
    ]
    assert union_aligned(inputs, exclude=["X"], source_column=None).columns == [
        "id",
        "y",
    ]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"include": ["size"], "exclude": ["price"]}, "not both"),
        ({"include": ["unknown"]}, "no columns"),
        ({"source_column": "Size"}, "already has"),
    ],
)
def test_union_rejects_invalid_options(shirts, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        union_aligned({"shirts": shirts}, **options)


def test_deduplicate_keeps_whole_rows_and_breaks_ties_deterministically(frame):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, None, "z"), (None, 2, None), (None, 3, "y")]
    for input_rows in (rows, rows[::-1] * 2):
        df = frame("key int, rank int, note string", input_rows)
        assert collect_sorted_rows(deduplicate(df, ["key"], ascending("rank"))) == [
            (1, 5, "a"),
            (None, 2, None),
        ]
        assert collect_sorted_rows(deduplicate(df, ["key"], descending("rank"))) == [
            (1, None, "z"),
            (None, 3, "y"),
        ]


def test_deduplicate_applies_partial_window_group_limit_before_shuffle(shirts):
    assert "row_number(), 1, Partial" in get_physical_plan(
        deduplicate(shirts, ["size"], ascending("price"))
    )
