"""Detect days on which a service number deviates from its own recent baseline.

Each day is compared with the same weekday in the previous five weeks, so the baseline tracks both
trend and weekly seasonality without per-number configuration. Scores are in standard deviations,
estimated from the residuals of the number's earlier days. Medians prevent one incident from masking
the next, and the spread is floored at the expected sampling noise, so that low-volume numbers do not
trigger alerts over a handful of receipts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asin,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    get,
    greatest,
    hypot,
    lead,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    nullif,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tallypost.functions.arguments import any_of
from tallypost.functions.numbers import safe_divide
from tallypost.functions.text import matching_labels
from tallypost.functions.times import instant, parts_since_epoch

BASELINE_DAYS = 35
MIN_BASELINE_DAYS = 21
ANOMALY_THRESHOLD = 4.0

# For a normal distribution, in standard deviations: the interdecile range, and the
# half-width of the central 80% interval.
_DECILE_RANGE, _FOUR_IN_FIVE = 2.563, 1.282
# Ratio of the variance of the sample median to the variance of the sample mean.
_MEDIAN_VARIANCE = 1.571


def score_days(
    receipts: DataFrame, as_of: datetime, count: str | None = None
) -> DataFrame:
    """Compute receipt count and failure rate per number and UTC day, with their baselines and three scores.

    ``volume_score`` is negative below the baseline volume. ``failure_score`` is high when the failure
    rate is elevated. ``silence_score`` grows over consecutive days without receipts, which detects an
    outage even for a number that is often inactive for a day. An inactive number is scored against
    its last baseline for as long as it stays inactive.

    Only days that have ended by ``as_of`` are included. Receipts with a null number form their own group.
    For pre-aggregated rows, ``count`` names the receipt count column; rows with a count below 1 are ignored.
    """
    today = parts_since_epoch("day", instant(as_of))
    weight = col(count) if count else lit(1)
    failures = F.sum(when(lower("status") == "failed", weight).otherwise(0))
    daily = (
        receipts.withColumn("day", parts_since_epoch("day", "inserted_at"))
        .filter((col("day") < today) & (weight > 0))
        .groupBy("number_id", "day")
        .agg(F.sum(weight).alias("receipts"), failures.alias("failures"))
    )
    days = _with_volume_scores(_with_inactive_days(_with_baseline_stats(daily), today))

    failure_rate = safe_divide("failures", "receipts")
    rate_residual = _arcsine_transform(failure_rate) - _arcsine_transform(
        col("usual_failure_share")
    )
    rate_std_error = sqrt(
        safe_divide(1, "receipts") + safe_divide(1, "baseline_receipts")
    )
    return days.filter(col("baseline_days") >= MIN_BASELINE_DAYS).select(
        "number_id",
        date_from_unix_date(col("day").cast("int")).alias("day"),
        "receipts",
        "usual_receipts",
        failure_rate.alias("failure_share"),
        "usual_failure_share",
        "volume_score",
        (rate_residual / hypot("share_spread", rate_std_error)).alias("failure_score"),
        sqrt(2 * col("silent_days") * log(1 / col("quiet_chance"))).alias(
            "silence_score"
        ),
    )


def detect_anomalous_days(
    receipts: DataFrame,
    as_of: datetime,
    count: str | None = None,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return the rows of :func:`score_days` with a score beyond ``threshold``, labeled by type in ``anomalies``."""
    anomalies = {
        "volume_spike": col("volume_score") > threshold,
        "volume_drop": col("volume_score") < -threshold,
        "failure_surge": col("failure_score") > threshold,
        "silence": col("silence_score") > threshold,
    }
    flagged = score_days(receipts, as_of, count).filter(any_of(anomalies.values()))
    return flagged.withColumn("anomalies", matching_labels(anomalies))


def _with_baseline_stats(daily: DataFrame) -> DataFrame:
    """Add trailing baseline statistics to each active day. A number has at most one row per calendar day."""
    baseline_window = _daily_window().rangeBetween(-BASELINE_DAYS, -1)
    baseline_df = daily.withColumns(
        {
            "next_day": lead("day").over(_daily_window()),
            "baseline_days": least(
                col("day") - F.min("day").over(_daily_window()), lit(BASELINE_DAYS)
            ),
            "baseline_receipts": F.sum("receipts").over(baseline_window),
            "baseline_failures": F.sum("failures").over(baseline_window),
            "volumes": map_from_entries(
                collect_list(struct("day", "receipts")).over(baseline_window)
            ),
            "shares": collect_list(col("failures") / col("receipts")).over(
                baseline_window
            ),
        }
    )
    # The pooled rate is the more precise estimate, unless an incident pushes it above most daily rates.
    pooled_rate = safe_divide("baseline_failures", "baseline_receipts")
    p10_rate, p90_rate = (
        _quantile(col("shares"), probability) for probability in (0.1, 0.9)
    )
    return baseline_df.withColumns(
        {
            "quiet_chance": (col("baseline_days") - size("volumes") + 1)
            / (col("baseline_days") + 2),
            "usual_failure_share": least(pooled_rate, nullif(p90_rate, lit(0.0))),
            "share_spread": (
                _arcsine_transform(p90_rate) - _arcsine_transform(p10_rate)
            )
            / _DECILE_RANGE,
        }
    ).drop("shares")


def _with_inactive_days(active_days: DataFrame, today: Column) -> DataFrame:
    """Add rows for the days without receipts after each active day, forward-filling that day's baseline."""
    end_day = coalesce("next_day", today) - 1
    days = active_days.withColumn(
        "silent_days", explode(sequence(lit(0).cast("long"), end_day - col("day")))
    )
    counts = {
        name: when(col("silent_days") == 0, col(name)).otherwise(0)
        for name in ("receipts", "failures")
    }
    return days.withColumns({"day": col("day") + col("silent_days"), **counts})


def _with_volume_scores(days: DataFrame) -> DataFrame:
    last_active = col("day") - col("silent_days")
    baseline = sequence(last_active - col("baseline_days"), last_active)
    same_weekday = F.filter(
        baseline, lambda day: (day < last_active) & ((col("day") - day) % 7 == 0)
    )
    volumes = transform(same_weekday, lambda day: coalesce(col("volumes")[day], lit(0)))
    days = days.withColumn("volumes", volumes).withColumn(
        "usual_receipts", _quantile(col("volumes"), 0.5)
    )

    level = _anscombe_transform(col("usual_receipts"))
    residual = _anscombe_transform(col("receipts")) - level
    residual_window = _daily_window().rangeBetween(-2 * BASELINE_DAYS, -1)
    abs_residual = when(col("receipts") > 0, F.abs(residual))
    relative_residual = when(col("usual_receipts") > 0, abs_residual / level)
    days = days.withColumn("misses", collect_list(abs_residual).over(residual_window))
    days = days.withColumn(
        "ratios", collect_list(relative_residual).over(residual_window)
    )
    # Receipts are bursty, which adds noise even on low-volume days, and demand varies in proportion to the level.
    stddev = (
        greatest(_quantile(col("misses"), 0.8), level * _quantile(col("ratios"), 0.8))
        / _FOUR_IN_FIVE
    )
    noise_floor = sqrt(1 + safe_divide(_MEDIAN_VARIANCE, size("volumes")))
    return days.withColumn("volume_score", residual / greatest(stddev, noise_floor))


def _daily_window() -> WindowSpec:
    return Window.partitionBy("number_id").orderBy("day")


def _quantile(values: Column, probability: float) -> Column:
    return get(sort_array(values), (array_size(values) * probability).cast("int"))


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes the standard deviation of a Poisson count at 1."""
    return 2 * sqrt(count + 3 / 8)


def _arcsine_transform(proportion: Column) -> Column:
    """Apply the arcsine transform, which stabilizes the variance of a proportion of n trials at 1/n."""
    return 2 * asin(sqrt(proportion))
