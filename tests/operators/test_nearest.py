"""Tests for nearest-site search against brute-force pairwise distances."""

import math
import random

import numpy as np
import pytest

from tallypost.operators import nearest
from tests.comparing import get_physical_plan, collect_sorted_rows

POINTS = "id int, latitude double, longitude double"
SITES = "site int, latitude double, longitude double"


def places(rng, count):
    """Generate random (latitude, longitude) pairs, half clustered in one city and half spread worldwide."""
    city_points = [
        (rng.uniform(19, 19.3), rng.uniform(72.8, 73)) for _ in range(count // 2)
    ]
    return city_points + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 2)
    ]


def unit_vectors(coordinates):
    latitude, longitude = np.radians(coordinates).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("sites_per_bundle", [5_000, 60])
def test_nearest_site_matches_brute_force(frame, monkeypatch, sites_per_bundle):
    monkeypatch.setattr(nearest, "SITES_PER_BUNDLE", sites_per_bundle)
    rng = random.Random(6)
    sites = places(rng, 200)
    points = [
        *places(rng, 600),
        (90, 0),
        (-90, 0),
        (0, 180),
        (0, -180),
        *[(19.1, 72.9)] * 300,
    ]
    chord_lengths = np.linalg.norm(
        unit_vectors(points)[:, None] - unit_vectors(sites), axis=2
    )

    result_df = nearest.nearest_site(
        frame(POINTS, [(point_id, *point) for point_id, point in enumerate(points)]),
        frame(SITES, [(site_id, *site) for site_id, site in enumerate(sites)]),
        "site",
        unit="mi",
    )
    *_, nearest_site_ids, distances = zip(*collect_sorted_rows(result_df))
    assert list(nearest_site_ids) == chord_lengths.argmin(axis=1).tolist()
    assert distances == pytest.approx(
        2 * 3961 * np.arcsin(chord_lengths.min(axis=1) / 2)
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_ties_resolve_to_smallest_label_and_invalid_points_get_null(frame):
    points_df = frame(POINTS, [(1, 0, 0), (2, None, 0), (3, math.nan, 0), (4, 0, 181)])
    result_df = nearest.nearest_site(
        points_df, frame(SITES, [(9, 0, 40), (8, 0, -40)]), "site"
    )
    assert collect_sorted_rows(result_df.select("id", "site")) == [
        (1, 8),
        (2, None),
        (3, None),
        (4, None),
    ]
