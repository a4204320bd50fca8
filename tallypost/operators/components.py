"""Connected components of ids linked transitively by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from tallypost.functions.arguments import named
from tallypost.operators.skew import HotKeys, find_hot_keys, salted_join
from tallypost.scratch import new_work_folder, materialize_as_parquet


def find_connected_components(
    df: DataFrame, id_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return each non-null id with its cluster's minimum id (``cluster_id``) and id count (``cluster_size``).

    Two ids are linked if they share a non-null value in the same column of ``link_columns``. Each id
    is joined only to the minimum id with that value, which avoids generating all pairs.
    """
    valid_df = df.filter(named(id_column).isNotNull())
    values = posexplode(
        array(*(named(column).cast("string") for column in link_columns))
    )
    links = valid_df.select(
        named(id_column).alias("node"), values.alias("kind", "value")
    ).filter("value IS NOT NULL")
    shared_values = (
        links.groupBy("kind", "value")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("greatest"))
        .filter("neighbour < greatest")
    )
    edges = salted_join(links, shared_values, ["kind", "value"], "inner").select(
        "node", "neighbour"
    )

    members = connected_components(edges)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = salted_join(
        members, clusters, ["component"], "inner"
    ).withColumnRenamed("node", id_column)
    return (
        valid_df.select(named(id_column))
        .distinct()
        .join(assignments, id_column, "left")
        .select(
            named(id_column),
            coalesce("cluster_id", named(id_column)).alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each node in a (``node``, ``neighbour``) edge list, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each round maps every node to the minimum-hash node in its neighbourhood. The graph
    shrinks by a constant factor regardless of topology, so a chain takes O(log n) rounds and the total
    cost is a small multiple of the first round's. Each hash seed is used for two rounds, which is
    enough to contract a hub of any degree.
    """
    work_dir = new_work_folder(edges.sparkSession, "components")
    rounds: list[tuple[DataFrame, HotKeys]] = []
    edges = materialize_as_parquet(_symmetrize_edges(edges), f"{work_dir}/edges-0")
    while not edges.isEmpty():
        leaders = materialize_as_parquet(
            _min_hash_neighbours(edges, seed=len(rounds) // 2),
            f"{work_dir}/leaders-{len(rounds)}",
        )
        hot_keys = find_hot_keys(edges, ["node"])
        rounds.append((leaders, hot_keys))
        contracted = edges.filter("node < neighbour")
        for endpoint in ("node", "neighbour"):
            contracted = salted_join(
                contracted,
                leaders.toDF(endpoint, "leader"),
                [endpoint],
                "inner",
                hot=hot_keys,
            )
            contracted = contracted.withColumn(endpoint, col("leader")).drop("leader")
        edges = materialize_as_parquet(
            _symmetrize_edges(contracted), f"{work_dir}/edges-{len(rounds)}"
        )

    labels = edges.toDF("node", "component")
    for leaders, hot_keys in reversed(rounds):
        joined = salted_join(
            leaders, labels.toDF("leader", "component"), ["leader"], hot=hot_keys
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize_as_parquet(labels, f"{work_dir}/labels")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = struct("node", "neighbour")
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return (
        edges.filter("node != neighbour")
        .select(inline(array(forward_edge, reverse_edge)))
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the minimum-hash node among itself and its neighbours."""

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    return edges.groupBy("node").agg(
        F.min(least(build_sort_key("node"), build_sort_key("neighbour")))["node"].alias(
            "leader"
        )
    )
