"""Tests that sliced windows match standard Spark windows without sending an entire group to one task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lag, last, lead, row_number

from tallypost.operators import slices
from tallypost.operators.ordered import ascending, in_order
from tallypost.operators.slices import SLICE
from tests.comparing import assert_tables_equal, get_physical_plan
from tests.made_up import EDGE_CASE_STRINGS, at

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

SCHEMA = "key string, at timestamp, text string, value long"
ORDER = ["at", "text", "value"]
NUM_ROWS = 3_000
REFERENCE_WINDOW_FUNCTIONS = {
    "with_previous": lambda window: lag("value").over(window),
    "with_next": lambda window: lead("value").over(window),
    "with_last_seen": lambda window: last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ),
}


@pytest.fixture(scope="module", params=["varied", "same_moment", "exact_copies"])
def skewed(request, frame):
    """Build a DataFrame with two hot keys (one null) and many rare keys. Values are sparse, so some slices have only nulls."""
    rng = random.Random(1)

    def generate_row():
        key = rng.choice(["hot", None, str(rng.randrange(200))])
        timestamp = rng.choice([None, *(at(rng.random() * 1_000) for _ in range(20))])
        value = rng.randrange(10**6) if rng.random() < 0.01 or key is None else None
        if key == "hot" and request.param == "exact_copies":
            return key, at(), "copy", 1
        return (
            key,
            at() if request.param == "same_moment" else timestamp,
            rng.choice([None, *EDGE_CASE_STRINGS]),
            value,
        )

    return frame(SCHEMA, [generate_row() for _ in range(NUM_ROWS)])


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole_table"])
def test_sliced_windows_match_standard_windows(skewed, keys):
    groups = in_order(skewed, keys, ORDER)
    window = Window.partitionBy(*keys).orderBy(*ascending(*ORDER))
    expected_df = skewed.withColumn("result", row_number().over(window).cast("long"))
    assert_tables_equal(groups.with_row_number("result"), expected_df)
    for method, reference_fn in REFERENCE_WINDOW_FUNCTIONS.items():
        assert_tables_equal(
            getattr(groups, method)("result", "value"),
            skewed.withColumn("result", reference_fn(window)),
        )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole_table"])
@pytest.mark.parametrize("partitions", [1, 4, 8, 32])
def test_hot_keys_are_split_into_smaller_slices(skewed, keys, partitions):
    slice_sizes_df = (
        in_order(skewed.repartition(partitions), keys, ORDER)
        .rows.groupBy(*keys, SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 4


@pytest.mark.parametrize(
    ("body", "needs_whole_bodies"),
    [
        ("concat(id, repeat('x', 500))", False),
        ("concat(if(id % 2 = 0, id, 7), repeat('x', 500))", False),
        ("concat(repeat('x', 500), id)", True),
    ],
    ids=["differ_early", "half_are_copies", "differ_late"],
)
def test_slice_boundaries_use_full_text_only_when_needed_to_distinguish_rows(
    spark, monkeypatch, body, needs_whole_bodies
):
    original_sample_cuts = slices._sample_cuts
    samples = []
    monkeypatch.setattr(
        slices,
        "_sample_cuts",
        lambda *args: samples.append(original_sample_cuts(*args)) or samples[-1],
    )
    df = (
        spark.range(NUM_ROWS)
        .selectExpr("0 AS at", "0 AS sender", f"{body} AS body")
        .withColumn("last", crc32("body"))
    )
    groups = in_order(df, [], df.columns)
    assert (
        any("x" * 500 in boundary for boundaries in samples for boundary in boundaries)
        == needs_whole_bodies
    )
    assert (
        groups.rows.groupBy(SLICE).count().agg(F.max("count")).first()[0] < NUM_ROWS / 4
    )
    expected_df = df.withColumn(
        "number", row_number().over(Window.orderBy("body")).cast("long")
    )
    assert_tables_equal(groups.with_row_number("number"), expected_df)


def test_global_row_number_avoids_single_partition(spark):
    numbered_df = in_order(spark.range(10_000), [], ["id"]).with_row_number("number")
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert numbered_df.filter("number != id + 1").isEmpty()


def test_unskewed_groups_use_standard_window(spark):
    uniform_df = spark.range(10_000).withColumn("key", col("id") % 1_000)
    assert "Join" not in get_physical_plan(
        in_order(uniform_df, ["key"], ["id"]).with_previous("previous", "id")
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_row_number_handles_empty_and_single_row_tables(spark, rows):
    numbered_df = in_order(spark.range(rows), [], ["id"]).with_row_number("number")
    assert numbered_df.collect() == [(0, 1)][:rows]
