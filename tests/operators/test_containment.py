"""Tests for point-in-polygon joins, using shapes whose interiors are known analytically."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tallypost.operators.containment import join_points_to_polygons
from tests.comparing import collect_sorted_rows
from tests.made_up import make_postal_area


@pytest.fixture
def locate(frame):
    def run_spatial_join(points, *areas):
        points_df = frame(
            "id int, longitude double, latitude double",
            [(i, *point) for i, point in enumerate(points)],
        )
        polygons_df = frame("postal_areas", areas).select(
            "pincode", col("geometry.coordinates").alias("rings")
        )
        return collect_sorted_rows(
            join_points_to_polygons(points_df, polygons_df, "rings").select(
                "id", "pincode"
            )
        )

    return run_spatial_join


def make_diamond_ring(radius):
    return [[radius, 0], [0, radius], [-radius, 0], [0, -radius]]


@pytest.mark.usefixtures("small_keys_are_hot")
def test_polygon_with_hole_spanning_many_grid_cells(locate):
    rng = random.Random(10)
    points = [
        (rng.uniform(-2.5, 2.5), rng.choice([0, 1, rng.uniform(-2.5, 2.5)]))
        for _ in range(1_000)
    ]
    points += [(1.2, 0.3)] * 500
    expected = [
        (point_id, "ring")
        for point_id, (x, y) in enumerate(points)
        if 1 < abs(x) + abs(y) < 2
    ]
    assert (
        locate(
            points, make_postal_area("ring", make_diamond_ring(2), make_diamond_ring(1))
        )
        == expected
    )


def test_point_on_shared_boundary_matches_exactly_one_polygon(locate):
    triangles = make_postal_area(
        "upper", [[0, 0], [0.7, 0.3], [0, 0.3]]
    ), make_postal_area("lower", [[0, 0], [0.7, 0], [0.7, 0.3]])
    boundary_points = [(0.7 * step / 50, 0.3 * step / 50) for step in range(1, 50)]
    assert [point_id for point_id, _ in locate(boundary_points, *triangles)] == list(
        range(49)
    )


def test_invalid_points_and_polygons_do_not_match(locate):
    invalid_areas = [
        {"pincode": "none"},
        make_postal_area("empty", []),
        make_postal_area("short", [[1], [0, 1]]),
        make_postal_area("nan", make_diamond_ring(math.nan)),
    ]
    points = [(0.1, 0.1), (None, 0.1), (math.nan, 0.1), (0.1, math.inf)]
    assert locate(
        points, make_postal_area("sound", make_diamond_ring(1)), *invalid_areas
    ) == [(0, "sound")]
