"""Tests for hot key detection and salted joins."""

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    create_map,
    desc,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tallypost.operators.skew import MIN_HOT_ROWS_SETTING, find_hot_keys, salted_join
from tallypost.scratch import materialize
from tests.comparing import assert_tables_equal

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Create a session with auto-broadcast and AQE disabled, so joins shuffle and partitions stay fixed."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def rows(shuffling):
    """Build a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return shuffling.range(0, NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(shuffling):
    return shuffling.range(500).select(
        nullif("id", lit(0)).cast("int").alias("key"), col("id").alias("label")
    )


def test_only_keys_exceeding_per_task_row_share_are_hot(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    assert {
        row.key
        for row in rows.filter(hot_keys.contain([col("key")]))
        .select("key")
        .distinct()
        .collect()
    } == {7, None}
    assert hot_keys.rows == pytest.approx(NUM_ROWS * 2 / 3, rel=0.1)
    assert not find_hot_keys(rows, ["id"])


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(0, 3_000_000, numPartitions=1).select(
        lit("same").alias("key")
    ).write.parquet(f"{tmp_path}/rows")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet")) < 100_000
    )
    assert find_hot_keys(
        spark.read.parquet(f"{tmp_path}/rows"), ["key"]
    ).rows == pytest.approx(3_000_000, rel=0.1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(rows, lookup, how, nulls_match):
    right_df = lookup.withColumnRenamed("key", "other")
    expected_df = rows.join(
        right_df, expr("key <=> other" if nulls_match else "key = other"), how
    ).drop("other")
    assert_tables_equal(
        salted_join(rows, lookup, ["key"], how, nulls_match=nulls_match), expected_df
    )


def test_string_hot_key_matches_numeric_key_via_implicit_cast(rows, lookup):
    padded_df = rows.withColumn("key", concat(lit("0"), "key"))
    assert (
        salted_join(padded_df, lookup, ["key"], "inner").count()
        == rows.join(lookup, "key").count()
    )


def test_salted_join_spreads_duplicates_from_one_partition_across_tasks(rows, lookup):
    duplicates_df = rows.select("key", create_map(lit("unsortable"), "key")).coalesce(1)
    key_partitions_df = (
        salted_join(duplicates_df, lookup, ["key"])
        .select("key", spark_partition_id())
        .distinct()
    )
    assert sum(row.key == 7 for row in key_partitions_df.collect()) >= 4


def test_partition_assignment_is_independent_of_input_row_order(rows, lookup):
    def get_partition_ids(sort_order):
        return salted_join(
            materialize(rows.sortWithinPartitions(sort_order)), lookup, ["key"]
        ).select("id", spark_partition_id())

    assert_tables_equal(get_partition_ids(asc("id")), get_partition_ids(desc("id")))


def test_rejects_join_types_that_would_duplicate_lookup_rows(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, lookup, ["key"], "full")
