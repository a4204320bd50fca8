"""Tests for finding connected components of linked IDs."""

import random

import pytest
from pyspark.sql.functions import expr

from tallypost.operators.components import find_connected_components
from tests.comparing import collect_sorted_rows


def brute_force_components(rows):
    clusters = []
    for row_id, *values in rows:
        nodes = {
            ("id", row_id),
            *(
                (column, value)
                for column, value in enumerate(values)
                if value is not None
            ),
        }
        overlapping = [cluster for cluster in clusters if cluster & nodes]
        clusters = [cluster for cluster in clusters if not cluster & nodes] + [
            nodes.union(*overlapping)
        ]
    ids_per_cluster = [
        [value for column, value in cluster if column == "id"] for cluster in clusters
    ]
    return sorted(
        (row_id, min(ids), len(ids)) for ids in ids_per_cluster for row_id in ids
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_random_graph_with_hot_key_matches_brute_force(frame):
    rng = random.Random(5)
    rows = [
        (
            rng.randrange(900),
            rng.choice([None, rng.randrange(300), -1]),
            rng.randrange(1_500),
        )
        for _ in range(600)
    ]
    df = frame("id long, a int, b int", [*rows, (None, 1, 2)])
    assert collect_sorted_rows(
        find_connected_components(df, "id", ["a", "b"])
    ) == brute_force_components(rows)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(1, 3_001).select(
        "id", expr("id div 2").alias("a"), expr("(id + 1) div 2").alias("b")
    )
    clusters_df = (
        find_connected_components(chain_df, "id", ["a", "b"])
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert clusters_df.collect() == [(1, 3_000, 3_000)]
