"""Queries for the H1 2025 close, with the period and settings pinned so that reruns are reproducible.

Each function wraps the query of the same name, which by default infers its period from the data and
uses the current time as its run time.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallypost.queries import (
    audits,
    checks,
    estimates,
    models,
    reports,
    streams,
    toolkit,
)
from tallypost.sources.schemas import STATUSES

# Start date (inclusive) and end date (exclusive) of the half year.
DAYS = (date(2025, 1, 1), date(2025, 7, 1))
# Timestamps of the interim runs and the closing run.
APRIL, JUNE, LAST_DAY, CLOSE = (
    datetime(2025, *month_day, tzinfo=UTC)
    for month_day in [(4, 1), (6, 1), (6, 30), (7, 1)]
)

# Columns expected in the receipt sheet, and columns excluded from the raw extract. Unknown names are ignored.
AGREED_RECEIPT_COLUMNS = (*STATUSES.columns, "error_code")
WITHHELD_COLUMNS = ("UUID", "Updated_At", "no_such_column")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return models.daily_refresh(spark, folder, run_time=CLOSE)


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    return models.build_models(spark, folder, run_time=CLOSE)


def message_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return models.message_history_incremental(spark, folder, borders=(APRIL, JUNE))


def contact_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return models.contact_dimension_upsert(spark, folder, borders=(JUNE, LAST_DAY))


def audit_log_full(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_log_full(spark, folder, run_time=CLOSE)


def audit_log_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_log_incremental(
        spark, folder, run_time=CLOSE, earlier_runs=(APRIL, JUNE)
    )


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.completeness_report(spark, folder, run_time=CLOSE)


def date_spine_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_spine_daily_volume(spark, folder, *DAYS)


def active_subscriptions_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_subscriptions_daily(spark, folder, *DAYS)


def time_to_read_curve(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_to_read_curve(spark, folder, run_time=CLOSE)


def rolling_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.rolling_active_users_approx(spark, folder, *DAYS)


def read_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.read_propensity_model(spark, folder, training_end=JUNE)


def volume_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.volume_anomaly_detection(spark, folder, run_time=CLOSE)


def tally_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.tally_anomaly_detection(spark, folder, run_time=CLOSE)


def check_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_suite_run(spark, folder, run_time=CLOSE)


def check_recency(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_recency(spark, folder, run_time=CLOSE.replace(hour=12))


def check_column_set(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_column_set(spark, folder, expected=AGREED_RECEIPT_COLUMNS)


def stream_undelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_undelivered_messages(spark, folder, run_time=CLOSE)


def select_columns_except(spark: SparkSession, folder: str) -> DataFrame:
    return toolkit.select_columns_except(spark, folder, excluded=WITHHELD_COLUMNS)
