"""Tests for how each data quality check handles nulls, bounds, empty tables and its options."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from tallypost.quality import drift, groups, rows, sequences, tables
from tests.comparing import collect_sorted_rows
from tests.made_up import at

GROUPED_SCHEMA = "team string, value int"


def score(result, agg_expr):
    return result.agg(expr(agg_expr)).first()[0]


@pytest.mark.parametrize(
    ("bounds", "fails"),
    [
        ({"min_value": 0, "max_value": 10}, [True, False, False, True, True, False]),
        (
            {"min_value": 0, "max_value": 10, "inclusive": False},
            [True, True, True, True, True, False],
        ),
        ({"min_value": 0}, [True, False, False, False, True, False]),
        ({}, [False] * 6),
    ],
)
def test_accepted_range(evaluate, bounds, fails):
    results = evaluate(
        rows.is_out_of_range("value", **bounds),
        "value double",
        [-1, 0, 10, 11, math.nan, None],
    )
    assert list(map(bool, results)) == fails


def test_range_bound_accepts_column_or_sql_expression(evaluate):
    for bound in (col("b"), "b", "2 * b - 2"):
        assert evaluate(
            rows.is_out_of_range("a", max_value=bound), "a int, b int", [(1, 2), (3, 2)]
        ) == [False, True]


def test_null_conditions_do_not_fail_unless_null_safe(evaluate):
    pairs = [(1, 1), (1, 2), (1, None)]
    assert evaluate(rows.is_untrue("a = b"), "a int, b int", pairs) == [
        False,
        True,
        None,
    ]
    assert evaluate(rows.is_untrue("= 1", column="b"), "a int, b int", pairs) == [
        False,
        True,
        None,
    ]
    assert evaluate(rows.is_unequal("a", "b"), "a int, b int", pairs) == [
        False,
        True,
        None,
    ]
    assert evaluate(
        rows.is_unequal("a", "b", null_safe=True), "a int, b int", pairs
    ) == [False, True, True]


def test_empty_strings_with_and_without_trimming(evaluate):
    texts = ["", "  ", "\t", None]
    assert evaluate(rows.is_empty_string("text"), "text string", texts) == [
        True,
        True,
        False,
        None,
    ]
    assert evaluate(rows.is_empty_string("text", trim=False), "text string", texts) == [
        True,
        False,
        False,
        None,
    ]


def test_nulls_count_as_duplicates_only_in_composite_keys(frame):
    df = frame(GROUPED_SCHEMA, [("a", None), ("a", None), ("a", 1), ("b", 1)])
    assert collect_sorted_rows(groups.unique(df, "value")) == [(1, 2)]
    assert collect_sorted_rows(groups.unique_combination(df, ["team", "value"])) == [
        ("a", None, 2)
    ]


def test_null_in_value_list_does_not_mask_failures(frame):
    df = frame(GROUPED_SCHEMA, [("a", 1), ("a", 2), ("a", None)])
    assert collect_sorted_rows(groups.accepted_values(df, "value", [1, None])) == [
        (2, 1)
    ]
    assert collect_sorted_rows(groups.not_accepted_values(df, "value", [1, None])) == [
        (1, 1)
    ]


def test_empty_table_fails_only_ungrouped_at_least_one(frame):
    empty_df = frame(GROUPED_SCHEMA, [])
    assert collect_sorted_rows(groups.at_least_one(empty_df, "value")) == [(0,)]
    assert groups.at_least_one(empty_df, "value", ["team"]).isEmpty()
    assert groups.not_constant(empty_df, "value").isEmpty()
    assert groups.not_null_proportion(empty_df, "value", 0.5).isEmpty()


def test_not_constant_ignores_nulls(frame):
    df = frame(GROUPED_SCHEMA, [("a", 1), ("a", None), ("b", None), ("c", 1), ("c", 2)])
    assert collect_sorted_rows(groups.not_constant(df, "value", ["team"])) == [("a", 1)]


def test_not_null_proportion_bounds_are_inclusive(frame):
    df = frame(GROUPED_SCHEMA, [("a", 1)] * 7 + [("a", None)] * 93)
    assert groups.not_null_proportion(df, "value", 0.07, 0.07).isEmpty()
    assert collect_sorted_rows(groups.not_null_proportion(df, "value", 0.071)) == [
        (0.07,)
    ]


def test_recency_by_timestamp_and_by_date(frame):
    df = frame(
        "team string, at timestamp",
        [("a", at()), ("b", at(-1)), ("c", at(days=-1)), ("d", None)],
    )
    for ignore_time, stale_teams in ((False, ["b", "c"]), (True, ["c"])):
        failures = groups.recency(df, "at", "day", 1, at(days=1), ignore_time, ["team"])
        assert [row[0] for row in collect_sorted_rows(failures)] == stale_teams


def test_sequential_values_per_group(frame):
    df = frame(
        GROUPED_SCHEMA,
        [
            ("a", 2),
            ("a", 4),
            ("a", 4),
            ("a", None),
            ("b", 1),
            ("b", 2**31 - 1),
            ("b", 2**31 - 1),
        ],
    )
    failures = sequences.sequential_values(df, "value", 2, group_by=["team"])
    assert collect_sorted_rows(failures) == [
        ("a", 4, 4),
        ("b", 2**31 - 1, 1),
        ("b", 2**31 - 1, 2**31 - 1),
    ]


def test_sequential_values_by_month(frame):
    df = frame("day date", [(date(2025, month, 1),) for month in (1, 2, 3, 5)])
    assert collect_sorted_rows(
        sequences.sequential_values(df, "day", part="month")
    ) == [(date(2025, 5, 1), date(2025, 3, 1))]


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({}, [5, 9]),
        ({"zero_length_allowed": True}, [5]),
        ({"gaps": "not_allowed"}, [2, 5, 6, 9]),
        ({"gaps": "required"}, [0, 5, 9]),
    ],
)
def test_exclusive_ranges_handles_adjacency_gaps_and_overlaps(frame, options, failing):
    df = frame(
        "team string, low int, high int",
        [("a", 0, 2), ("a", 2, 4), ("a", 5, 7), ("a", 6, 8), ("a", 9, 9)],
    )
    result = sequences.exclusive_ranges(df, "low", "high", ["team"], **options)
    assert [row[1] for row in collect_sorted_rows(result)] == failing


def test_open_ended_range_passes_only_with_coalesced_bound(frame):
    df = frame("team string, low int, high int", [("a", 0, 2), ("a", 2, None)])
    assert sequences.exclusive_ranges(df, "low", "high", ["team"]).count() == 1
    assert sequences.exclusive_ranges(
        df, "low", "coalesce(high, 999)", ["team"]
    ).isEmpty()


def test_exclusive_ranges_rejects_invalid_gaps_option(frame):
    with pytest.raises(ValueError, match="sometimes"):
        sequences.exclusive_ranges(
            frame(GROUPED_SCHEMA, []), "value", "value", gaps="sometimes"
        )


def test_relationships_skip_null_keys_on_both_sides(frame):
    child_df = frame(
        GROUPED_SCHEMA, [("a", 1), ("a", 2), ("a", 2), ("a", None), ("skipped", 9)]
    )
    parent_df = frame(
        "id long, live boolean", [(1, True), (1, True), (2, False), (None, True)]
    )
    orphans = tables.relationships(
        child_df, parent_df, "value", "id", "team = 'a'", "live"
    )
    assert collect_sorted_rows(orphans) == [("a", 2), ("a", 2)]


def test_cardinality_equality_treats_null_as_value(frame):
    a = frame("x int", zip([1, 1, 2, None]))
    b = frame("y int", zip([1, 3, None]))
    expected = [("a", 1, 2), ("a", 2, 1), ("b", 1, 1), ("b", 3, 1)]
    assert collect_sorted_rows(tables.cardinality_equality(a, b, "x", "y")) == expected


@pytest.mark.parametrize(
    ("strict", "unequal", "too_many"), [(False, 2, 3), (True, 4, 5)]
)
def test_unmatched_groups_count_only_in_strict_mode(frame, strict, unequal, too_many):
    a = frame("team string", zip(["more"] * 3 + ["same", "only a", None]))
    b = frame("team string", zip(["more", "same", "only b", None]))
    assert (
        score(
            tables.equal_rowcount(a, b, ["team"], strict),
            tables.EQUAL_ROWCOUNT_FAILURES_EXPR,
        )
        == unequal
    )
    assert (
        score(
            tables.fewer_rows_than(a, b, ["team"], strict),
            tables.FEWER_ROWS_FAILURES_EXPR,
        )
        == too_many
    )


@pytest.mark.parametrize(
    ("a", "b", "unequal", "too_many"),
    [(3, 0, 3, 3), (0, 3, 3, 0), (0, 0, 0, 1), (2, 3, 1, 0)],
)
def test_empty_table_counts_as_zero_rows_only_in_strict_mode(
    spark, a, b, unequal, too_many
):
    def count_failures(strict):
        dfs = spark.range(a), spark.range(b)
        return (
            score(
                tables.equal_rowcount(*dfs, strict=strict),
                tables.EQUAL_ROWCOUNT_FAILURES_EXPR,
            ),
            score(
                tables.fewer_rows_than(*dfs, strict=strict),
                tables.FEWER_ROWS_FAILURES_EXPR,
            ),
        )

    assert count_failures(strict=True) == (unequal, too_many)
    assert count_failures(strict=False) == ((unequal, too_many) if a and b else (0, 0))


def test_equality_supports_column_subset(frame):
    a = frame(GROUPED_SCHEMA, [("a", 1), ("a", 3), ("b", None)])
    b = frame(GROUPED_SCHEMA, [("a", 2), ("b", None), ("b", None)])
    assert tables.equality(a, b, ["team"]).isEmpty()
    assert score(tables.equality(a, b), tables.EQUALITY_FAILURES_EXPR) == 4


def test_column_sets_ignore_case_and_order(frame):
    assert collect_sorted_rows(
        tables.column_set(frame(GROUPED_SCHEMA, []), ["Value", "size"])
    ) == [("SIZE", "missing"), ("TEAM", "extra")]


def test_drift_compares_distribution_with_previous_period(frame):
    labels_by_day = {
        0: "aab",
        1: "aaaabb",
        2: ["a", "b", None, None, None, None],
        4: "zz",
    }
    df = frame(
        "at timestamp, label string",
        [
            (at(days=day), label)
            for day in labels_by_day
            for label in labels_by_day[day] * 10
        ],
    )
    drifted = drift.distribution_drift(df, "label", "at", 0.1, "day")
    assert collect_sorted_rows(drifted) == [
        (at(days=1.5), 60, 60, pytest.approx(2 / 3), None)
    ]
    assert drift.distribution_drift(
        df, "label", "at", 0.1, "day", min_rows=61
    ).isEmpty()


@pytest.mark.parametrize("weekly_rows", [100, 100_000])
def test_drift_passes_stable_distribution_and_flags_renamed_label_at_any_size(
    spark, weekly_rows
):
    stable_df = spark.range(20 * weekly_rows).selectExpr(
        f"id div {weekly_rows} AS week",
        "timestamp_seconds(week * 7 * 86400) AS at",
        "substr('aaaaabbbcd', pmod(xxhash64(id), 10) + 1, 1) AS label",
    )
    assert drift.distribution_drift(stable_df, "label", "at", 0.05).isEmpty()
    renamed_df = stable_df.withColumn(
        "label", expr("if(label = 'b' AND week >= 12, 'renamed', label)")
    )
    assert drift.distribution_drift(renamed_df, "label", "at", 0.05).count() == 1
