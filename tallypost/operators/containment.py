"""Point-in-polygon join that uses a grid index to avoid a cross join.

Containment is tested by ray casting: a point is inside if an eastward ray crosses the boundary an odd
number of times, which also handles holes. Each polygon is split into grid cells that keep only the edges
a ray from that cell could cross. Points are then equi-joined to polygons on the grid cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    concat,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallypost.functions.arguments import named
from tallypost.functions.geo import is_valid_coordinate
from tallypost.operators.skew import salted_join

# Roughly the width of a postal area. A power of two avoids rounding errors in cell indices.
CELL_DEGREES = 1 / 8


def join_points_to_polygons(
    points: DataFrame,
    polygons: DataFrame,
    rings_column: str,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Join each point (``latitude``, ``longitude``) to every polygon that contains it.

    ``rings_column`` holds closed rings of [longitude, latitude] vertices, as in a GeoJSON polygon.
    A point on a shared boundary matches only one side. A polygon with an invalid vertex matches nothing.
    """

    def to_cell(degrees: Column) -> Column:
        return floor(degrees / cell_degrees)

    def spans_row(edge: Column) -> Column:
        return col("_row").between(to_cell(edge["south"][1]), to_cell(edge["north"][1]))

    def explode_cells(axis: int) -> Column:
        coordinates = transform(
            concat("_edges.south", "_edges.north"), lambda vertex: vertex[axis]
        )
        return explode(
            sequence(to_cell(array_min(coordinates)), to_cell(array_max(coordinates)))
        )

    is_valid = forall(
        flatten(named(rings_column)),
        lambda vertex: is_valid_coordinate(get(vertex, 1), get(vertex, 0)),
    )
    polygon_cells = (
        polygons.withColumn(
            "_edges", when(is_valid, flatten(transform(named(rings_column), _edges)))
        )
        .drop(rings_column)
        .withColumn("_row", explode_cells(1))
        .withColumn("_edges", F.filter("_edges", spans_row))
        .withColumn("_column", explode_cells(0))
    )
    indexed_points = points.filter(
        is_valid_coordinate("latitude", "longitude")
    ).withColumns(
        {"_row": to_cell(col("latitude")), "_column": to_cell(col("longitude"))}
    )
    return (
        salted_join(indexed_points, polygon_cells, ["_row", "_column"], "inner")
        .filter(array_size(F.filter("_edges", _ray_crosses_edge)) % 2 == 1)
        .drop("_row", "_column", "_edges")
    )


def _edges(ring: Column) -> Column:
    """Return a ring's edges oriented south to north, so adjacent polygons evaluate a shared edge identically."""

    def orient_edge(start: Column, end: Column) -> Column:
        is_northward = start[1] <= end[1]
        south = when(is_northward, start).otherwise(end)
        north = when(is_northward, end).otherwise(start)
        return struct(south.alias("south"), north.alias("north"))

    n_edges = greatest(array_size(ring) - 1, lit(0))
    return zip_with(F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), orient_edge)


def _ray_crosses_edge(edge: Column) -> Column:
    """Check if an eastward ray from the row's point crosses the edge (south end inclusive, north end exclusive)."""
    south = edge["south"]
    north = edge["north"]
    latitude = col("latitude")
    edge_fraction = try_divide(latitude - south[1], north[1] - south[1])
    crossing_longitude = south[0] + (north[0] - south[0]) * edge_fraction
    return (
        (south[1] <= latitude)
        & (latitude < north[1])
        & (col("longitude") < crossing_longitude)
    )
