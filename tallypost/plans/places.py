"""Geospatial analysis of the locations shared by contacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, get, struct

from tallypost.functions.geo import (
    haversine_distance,
    is_valid_coordinate,
    ring_vertex_centroid,
)
from tallypost.operators.containment import join_points_to_polygons
from tallypost.operators.nearest import nearest_site
from tallypost.operators.ordered import in_order

_COORDINATE_COLUMNS = ("latitude", "longitude")


def distances_between_shares(
    shares: DataFrame, units: Sequence[str] = ("mi", "km")
) -> DataFrame:
    """Pair each valid location share with the contact's previous one and compute ``distance_<unit>``."""
    distances = [
        haversine_distance(
            "previous.latitude", "previous.longitude", *_COORDINATE_COLUMNS, unit
        ).alias(f"distance_{unit}")
        for unit in units
    ]
    valid_shares = shares.dropna(subset=["masked_contact", "shared_at"]).filter(
        is_valid_coordinate(*_COORDINATE_COLUMNS)
    )
    return (
        in_order(valid_shares, ["masked_contact"], ["shared_at", "share_id"])
        .with_previous("previous", struct("share_id", *_COORDINATE_COLUMNS))
        .select(
            "share_id", col("previous.share_id").alias("previous_share_id"), *distances
        )
    )


def nearest_postal_area(shares: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Return the ``pincode`` of and distance to the nearest postal area centroid for each location share."""
    centroid = ring_vertex_centroid(get("geometry.coordinates", 0)).alias("centre")
    centroids = (
        postal_areas.select("pincode", centroid)
        .filter("centre IS NOT NULL")
        .select("pincode", "centre.*")
    )
    nearest = nearest_site(
        shares.select("share_id", *_COORDINATE_COLUMNS), centroids, "pincode", "km"
    )
    return nearest.select("share_id", "pincode", col("distance").alias("distance_km"))


def postal_area_reach(shares: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Count the distinct location shares (``pins``) and ``contacts`` within every ``pincode`` polygon."""
    areas = postal_areas.select("pincode", col("geometry.coordinates").alias("rings"))
    matched_shares = join_points_to_polygons(
        shares.select("share_id", "masked_contact", *_COORDINATE_COLUMNS),
        areas,
        "rings",
    )
    return (
        matched_shares.unionByName(areas.select("pincode"), allowMissingColumns=True)
        .groupBy("pincode")
        .agg(
            count_distinct("share_id").alias("pins"),
            count_distinct("masked_contact").alias("contacts"),
        )
    )
