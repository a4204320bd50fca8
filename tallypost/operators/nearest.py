"""Geospatial nearest-neighbour join that avoids a cross join of points and sites.

Uses a hierarchy of progressively finer grids. Each cell prunes its parent's candidate sites to
those that could be nearest to a point inside it. Each point is then compared only with the
candidates of its finest cell. The result is exact, however far away the nearest site is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    collect_set,
    cos,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallypost.functions.arguments import named
from tallypost.functions.geo import haversine_distance, is_valid_coordinate
from tallypost.operators.skew import salted_join
from tallypost.scratch import materialize

# Cell sizes in degrees. Powers of two avoid rounding errors when mapping points to cells and cells to parents.
CELL_DEGREES = (16, 2, 1 / 4, 1 / 16)
# Sites are pruned in bundles to keep the row size bounded regardless of the number of sites.
SITES_PER_BUNDLE = 5_000

_ROUNDING = 1e-12


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    label: str,
    unit: str = "km",
    cell_degrees: Sequence[float] = CELL_DEGREES,
) -> DataFrame:
    """Add the nearest site's ``label`` and ``distance`` to each point.

    Both DataFrames need ``latitude`` and ``longitude``. Ties resolve to the smallest label. The new columns are
    null if a point's coordinates are invalid or there are no sites. For very dense sites, add smaller cell sizes.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    is_valid = is_valid_coordinate(latitude, longitude)
    finest = cell_degrees[-1]
    indexed_points = points.withColumns(
        {
            "_row": when(is_valid, floor((latitude + 90) / finest)),
            "_column": when(is_valid, floor((longitude + 180) / finest)),
        }
    )
    occupied_cells = materialize(
        indexed_points.filter(is_valid).select("_row", "_column").distinct()
    )
    candidates = _candidates_per_cell(occupied_cells, sites, label, cell_degrees)

    def to_labelled_distance(site: Column) -> Column:
        distance = haversine_distance(
            latitude, longitude, site["latitude"], site["longitude"], unit
        )
        return struct(distance.alias("distance"), site["label"].alias("label"))

    return (
        salted_join(indexed_points, candidates, ["_row", "_column"])
        .withColumn("_nearest", array_min(transform("_sites", to_labelled_distance)))
        .withColumns(
            {label: col("_nearest.label"), "distance": col("_nearest.distance")}
        )
        .drop("_row", "_column", "_sites", "_nearest")
    )


def _candidates_per_cell(
    occupied: DataFrame, sites: DataFrame, label: str, cell_degrees: Sequence[float]
) -> DataFrame:
    """Return the candidate ``_sites`` for each occupied cell of the finest grid."""
    coarsest = cell_degrees[0]
    finest = cell_degrees[-1]
    num_bundles = math.ceil(sites.count() / SITES_PER_BUNDLE) or 1
    coordinates = col("latitude"), col("longitude")
    site = struct(
        named(label).alias("label"), *coordinates, *_to_cartesian(*coordinates)
    )
    cells = (
        sites.groupBy(
            pmod(xxhash64(named(label), "latitude", "longitude"), lit(num_bundles))
        )
        .agg(collect_set(site).alias("_sites"))
        .withColumn("_row", explode(sequence(lit(0), lit(int(180 // coarsest)))))
        .withColumn("_column", explode(sequence(lit(0), lit(int(360 // coarsest)))))
    )
    cells = _prune_candidates(cells, coarsest)
    for parent_size, size in zip(cell_degrees, cell_degrees[1:]):
        children = occupied.select(
            *(
                floor(col(axis) * finest / size).alias(axis)
                for axis in ("_row", "_column")
            )
        )
        join_conditions = [
            floor(col(axis) * size / parent_size) == col(f"_parent{axis}")
            for axis in ("_row", "_column")
        ]
        parents = cells.toDF("_parent_row", "_parent_column", "_sites")
        cells = _prune_candidates(
            children.distinct().join(parents, join_conditions), size
        )
    if num_bundles == 1:
        return cells
    return _prune_candidates(
        cells.groupBy("_row", "_column").agg(
            flatten(collect_list("_sites")).alias("_sites")
        ),
        finest,
    )


def _prune_candidates(cells: DataFrame, cell_size: float) -> DataFrame:
    """Drop sites that are farther from every point in a cell than the site closest to the cell's centre.

    This holds when the plane bisecting the two sites is farther from the centre than any corner of the cell.
    """
    centre = _to_cartesian(
        (col("_row") + 0.5) * cell_size - 90, (col("_column") + 0.5) * cell_size - 180
    )
    half_diagonal = math.radians(cell_size) / math.sqrt(2)

    def dot_product_diff(site: Column, other: Column) -> Column:
        return sum((site[axis] - other[axis]) * col(axis) for axis in "xyz")

    def select_closer(best: Column, site: Column) -> Column:
        return when(dot_product_diff(site, best) > 0, site).otherwise(best)

    def filter_candidates(closest: Column) -> Column:
        def can_be_nearest(site: Column) -> Column:
            chord_length = sqrt(
                sum(F.pow(site[axis] - closest[axis], 2) for axis in "xyz")
            )
            return (
                dot_product_diff(closest, site)
                <= chord_length * half_diagonal + _ROUNDING
            )

        return F.filter("_sites", can_be_nearest)

    candidates = aggregate("_sites", get("_sites", 0), select_closer, filter_candidates)
    return cells.select("*", *centre).select(
        "_row", "_column", candidates.alias("_sites")
    )


def _to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to x, y and z on the unit sphere, where Euclidean distance preserves great-circle ordering."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    return [
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
    ]
