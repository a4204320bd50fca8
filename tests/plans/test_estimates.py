"""Tests comparing sketch estimates with exact results, on data large enough to force approximation."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tallypost.operators.sketches import frequent_values, rolling_distinct
from tallypost.queries import estimates, half_year, reports_sql
from tallypost.queries.common_sql import CALENDAR, history
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_tables):
    return str(odd_tables if request.param == "odd" else data_dir / "sf0.1")


def assert_counts_are_close(estimated, exact):
    for (key, *estimated_counts), (exact_key, *exact_counts) in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert key == exact_key
        assert estimated_counts == [
            pytest.approx(count, rel=0.03, abs=1) if count else 0
            for count in exact_counts
        ]


def test_weekly_users(spark, folder):
    estimated = estimates.weekly_users_approx(spark, folder).drop("message_count")
    assert_counts_are_close(estimated, run_sql(reports_sql.WEEKLY_USER_TRENDS, folder))


def test_rolling_users(spark, folder):
    exact_sql = f"""
        SELECT date_day, count(DISTINCT masked_from_addr) FILTER (date_day - day < 7), count(DISTINCT masked_from_addr)
        FROM {CALENDAR} LEFT JOIN (SELECT *, inserted_at::DATE AS day FROM messages WHERE direction = 'inbound')
            ON date_day - day BETWEEN 0 AND 27
        GROUP BY date_day"""
    assert_counts_are_close(
        half_year.rolling_active_users_approx(spark, folder), run_sql(exact_sql, folder)
    )


def test_rolling_distinct_at_high_cardinality(spark):
    day = date_add(lit(date(2025, 1, 1)), (col("id") % 3).cast("int"))
    rolling = rolling_distinct(
        spark.range(600_000),
        day,
        "id",
        {"users": 2},
        date(2025, 1, 2),
        date(2025, 1, 6),
    )
    assert [users for _, users in collect_sorted_rows(rolling)] == pytest.approx(
        [400_000, 400_000, 200_000, 0], rel=0.03
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT message_type, list_sort(list(seconds_to_read::BIGINT)) FROM {history()}
        WHERE direction = 'outbound' AND failed_at IS NULL AND seconds_to_read IS NOT NULL GROUP BY message_type"""
    estimated = collect_sorted_rows(
        estimates.time_to_read_percentiles_approx(spark, folder)
    )
    assert estimated
    for (_, count, *percentiles), (_, values) in zip(
        estimated, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert count == len(values)
        tolerance = 0.001 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(values, value) + tolerance
            )


def test_frequent_contents_matches_exact_frequency_filter(spark, folder):
    exact_sql = """
        SELECT content, count(*) AS row_count, sum(count(*)) OVER ()::BIGINT AS total_rows
        FROM messages WHERE content IS NOT NULL GROUP BY content QUALIFY row_count * 200 >= total_rows"""
    assert collect_sorted_rows(
        estimates.frequent_contents_approx(spark, folder)
    ) == collect_sorted_rows(run_sql(exact_sql, folder))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id < 1_000, "bunched")
        .when(row_id % 150 == 0, "")
        .when(row_id % 300 == 1, "too rare")
    )
    df = spark.range(200_000).select(
        value.otherwise(row_id.cast("string")).alias("value")
    )
    assert collect_sorted_rows(frequent_values(df, "value", 0.005)) == [
        ("", 1_327, 200_000),
        ("bunched", 1_000, 200_000),
    ]
