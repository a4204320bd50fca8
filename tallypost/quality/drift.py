"""Drift detection for sudden changes in a column's distribution, such as a provider renaming a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
)

from tallypost.functions.arguments import named
from tallypost.functions.numbers import WIDE_INTEGER
from tallypost.functions.times import add_interval, as_utc_timestamp, truncate_timestamp

# One-sided critical value for a false positive rate of about 0.001 per period.
CRITICAL_Z_SCORE = 3.1


def distribution_drift(
    df: DataFrame,
    column: str,
    time: str,
    max_distance: float,
    part: str = "week",
    min_rows: int = 1,
) -> DataFrame:
    """Return each ``period`` in which a column's value distribution drifted from the previous period.

    ``distance`` is the total variation distance: the fraction of rows that would have to change value
    for the two distributions to match. Null counts as a value, and ``most_changed`` is the value whose
    proportion changed most. A period is checked only if it and the previous one each have at least ``min_rows``.

    Small samples are noisy, so a period fails only if its distance exceeds ``max_distance`` and a
    chi-squared test finds the difference significant.
    """
    period = truncate_timestamp(
        part, as_utc_timestamp(named(time), df.schema[time].dataType)
    )
    counts = (
        df.filter(named(time).isNotNull())
        .groupBy(period.alias("period"), named(column).alias("value"))
        .count()
    )
    as_current = struct("period", col("count").alias("now"), lit(0).alias("before"))
    as_previous = struct(
        add_interval(part, 1, "period").alias("period"),
        lit(0).alias("now"),
        col("count").alias("before"),
    )
    paired_counts = (
        counts.select("value", inline(array(as_current, as_previous)))
        .groupBy("period", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals = paired_counts.groupBy("period").agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("previous_rows")
    )

    # Scale the proportions to integers by their common denominator so that ties and sums are exact.
    current_rows = col("row_count").cast(WIDE_INTEGER)
    previous_rows = col("previous_rows").cast(WIDE_INTEGER)
    scaled_diff = F.abs(col("now") * previous_rows - col("before") * current_rows)
    distance = F.sum(scaled_diff).cast("double") / (
        2 * current_rows * previous_rows
    ).cast("double")
    weight = (current_rows * previous_rows).cast("double") * (
        col("now") + col("before")
    )
    # Wilson-Hilferty approximation: the cube root of chi-squared per degree of freedom is close to normal.
    dof = greatest(count("*") - 1, lit(1))
    variance = 2 / (9 * dof)
    z_score = (
        cbrt(F.sum(scaled_diff.cast("double") ** 2 / weight) / dof) - 1 + variance
    ) / sqrt(variance)
    most_changed = F.max(struct(scaled_diff, "value"))["value"]
    return (
        paired_counts.join(
            totals.filter(least("row_count", "previous_rows") >= max(min_rows, 1)),
            "period",
        )
        .groupBy("period", "row_count", "previous_rows")
        .agg(
            distance.alias("distance"),
            most_changed.alias("most_changed"),
            z_score.alias("score"),
        )
        .filter((col("distance") > max_distance) & (col("score") > CRITICAL_Z_SCORE))
        .drop("score")
    )
