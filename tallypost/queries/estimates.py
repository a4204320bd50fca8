"""Sketch-based approximate queries and model-based estimates."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from tallypost.functions.times import instant
from tallypost.jobs.warehouse import Warehouse
from tallypost.operators.lookups import single_value
from tallypost.operators.sketches import frequent_values
from tallypost.plans import anomalies, audience, delivery
from tallypost.plans.propensity import ReadPropensityModel, build_labelled_features
from tallypost.queries.common import (
    get_message_history,
    get_latest_messages,
    read_loaded_tables,
    resolve_run_time,
    period,
    table,
)
from tallypost.scratch import materialize

log = logging.getLogger(__name__)

# Fraction of messages used for training when no training cutoff is given. Newer messages are held out.
TRAINING_FRACTION = 0.8


def weekly_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly senders, addressees and active users using sketches instead of exact distinct counts."""
    return audience.estimate_weekly_users(
        get_latest_messages(spark, folder, *audience.AUDIENCE_FIELDS)
    )


def rolling_active_users_approx(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Estimate, for each day in the period, how many users sent a message in the trailing 7 and 28 days."""
    messages = table(spark, folder, "messages")
    return audience.rolling_active_users(messages, *period(messages, start, end))


def time_to_read_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail time-to-read percentiles per message type using quantile sketches."""
    return delivery.time_to_read_percentiles(
        get_message_history(spark, folder, "direction", "message_type")
    )


def frequent_contents_approx(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Find message bodies that account for at least ``min_share`` of the total, without counting every value."""
    frequent_df = frequent_values(
        table(spark, folder, "messages"), "content", min_share
    )
    return frequent_df.withColumnRenamed("row_count", "estimated_rows")


def read_propensity_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_end: datetime | None = None,
) -> DataFrame:
    """Train a model on messages inserted before ``training_end``, save it, and score the later messages.

    The result includes the ``was_read`` label, so it can also be used for holdout evaluation.
    """
    labelled_df = materialize(
        build_labelled_features(*read_loaded_tables(spark, folder))
    )
    inserted_micros = unix_micros("inserted_at")
    if training_end:
        is_training = inserted_micros < unix_micros(instant(training_end))
    else:
        is_training = inserted_micros < lit(
            single_value(
                labelled_df.agg(percentile_approx(inserted_micros, TRAINING_FRACTION))
            )
        )
    if labelled_df.filter(is_training).isEmpty():
        log.warning(
            "no outbound message was stored before the end of training, so every estimate is 0.5"
        )
    model = ReadPropensityModel.train(labelled_df.filter(is_training))
    model.save(Warehouse.at(spark, output).path("read_model"))
    return model.score(labelled_df.filter(~is_training)).select(
        "original_id", "was_read", "read_probability"
    )


def volume_anomaly_detection(
    spark: SparkSession, folder: str, run_time: datetime | None = None
) -> DataFrame:
    """Detect days on which a service number had a spike or drop in receipts, many failures, or no activity."""
    return anomalies.detect_anomalous_days(
        table(spark, folder, "statuses"), resolve_run_time(run_time)
    )


def tally_anomaly_detection(
    spark: SparkSession, folder: str, run_time: datetime | None = None
) -> DataFrame:
    """Detect anomalous days for bulk numbers, whose receipts are only available as pre-aggregated counts."""
    return anomalies.detect_anomalous_days(
        table(spark, folder, "receipt_tallies"),
        resolve_run_time(run_time),
        count="receipt_count",
    )
