"""Geospatial distance and coordinate functions. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asin,
    coalesce,
    cos,
    get,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallypost.functions.arguments import ColumnLike, as_column, as_operand

# Spherical Earth radius and conversion factors from miles.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}

Degrees = ColumnLike | float


def haversine_distance(
    lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees, unit: str = "mi"
) -> Column:
    """Return the great-circle distance between two points, in ``mi`` or ``km``."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {list(UNITS_PER_MILE)}, not {unit!r}")
    return (
        central_angle(lat1, lon1, lat2, lon2)
        * EARTH_RADIUS_MILES
        * UNITS_PER_MILE[unit]
    )


def central_angle(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the central angle between two points on a sphere, in radians."""
    lat1, lon1, lat2, lon2 = map(as_operand, (lat1, lon1, lat2, lon2))
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(
        F.abs(_haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1))
    )
    # Clamp to 1: for antipodal points, rounding error can push the value outside the domain of asin.
    return 2 * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def is_valid_coordinate(latitude: ColumnLike, longitude: ColumnLike) -> Column:
    """Return true for valid coordinates and false for null, NaN or out-of-range values."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return coalesce(in_range, lit(False))


def ring_vertex_centroid(ring: ColumnLike) -> Column:
    """Average the [longitude, latitude] vertices of a closed ring, excluding the repeated closing vertex.

    Returns a struct of ``latitude`` and ``longitude``, or null if the ring has no vertices
    or any vertex has a missing or non-finite coordinate.
    """
    ring = as_column(ring)
    vertices = F.slice(ring, 1, greatest(array_size(ring) - 1, lit(0)))

    def axis_mean(axis: int) -> Column:
        total = aggregate(
            vertices, lit(0.0), lambda acc, vertex: acc + get(vertex, axis)
        )
        return try_divide(total, array_size(vertices))

    latitude, longitude = axis_mean(1), axis_mean(0)
    # Spark sorts NaN above infinity, so this one comparison rules out both.
    is_finite = F.abs(latitude) + F.abs(longitude) < float("inf")
    return when(
        is_finite, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees / 2)), 2)
