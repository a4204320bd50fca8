"""Tests for geospatial distance and centroid functions."""

import math

import pytest

from tallypost.functions.geo import haversine_distance, ring_vertex_centroid

POINT_PAIR_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"


@pytest.mark.parametrize(("unit", "radius"), [("mi", 3961), ("km", 3961 * 1.60934)])
def test_haversine_matches_known_arc_lengths(evaluate, unit, radius):
    angles = {
        (19.1, 72.8, 19.1, 72.8): 0,
        (0, 0, 90, 0): 90,
        (0, 179.5, 0, -179.5): 1,
        (8, 20, -8, -160): 180,
    }
    distances = evaluate(
        haversine_distance("lat1", "lon1", "lat2", "lon2", unit),
        POINT_PAIR_SCHEMA,
        angles,
    )
    assert distances == pytest.approx(
        [math.radians(angle) * radius for angle in angles.values()]
    )


def test_haversine_returns_null_for_null_coordinate(evaluate):
    assert evaluate(
        haversine_distance("lat1", "lon1", "lat2", "lon2"),
        POINT_PAIR_SCHEMA,
        [(None, 0, 0, 0)],
    ) == [None]


def test_haversine_rejects_unknown_unit():
    with pytest.raises(ValueError, match="furlong"):
        haversine_distance(0, 0, 1, 1, "furlong")


def test_ring_centroid_requires_finite_points_and_excludes_closing_vertex(evaluate):
    invalid_rings = [
        None,
        [],
        [[1, 1]],
        [[1], [2, 2], [1]],
        [[1, math.nan], [2, 2], [1, 1]],
        [None, [2, 2], None],
    ]
    centroids = evaluate(
        ring_vertex_centroid("ring"),
        "ring array<array<double>>",
        [[[0, 0], [6, 0], [0, 3], [0, 0]], *invalid_rings],
    )
    assert centroids == [{"latitude": 1, "longitude": 2}] + [None] * len(invalid_rings)
