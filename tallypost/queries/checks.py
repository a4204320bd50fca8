"""Data quality checks for the messaging tables. Unless noted otherwise, an empty result means the check passed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallypost.functions.times import utc_date
from tallypost.jobs.warehouse import Warehouse
from tallypost.operators.union import union_aligned
from tallypost.plans.completeness import find_stale_last_statuses
from tallypost.quality import drift, groups, rows, sequences, tables
from tallypost.quality.suite import Check, run_suite
from tallypost.queries.common import (
    read_last_two_exports,
    read_loaded_tables,
    resolve_run_time,
    table,
)
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import EXPORT_DATE, KNOWN_STATUSES, MESSAGES, STATUSES

log = logging.getLogger(__name__)

# Placeholder values that some tools write instead of null for a missing message body.
PLACEHOLDER_BODIES = ("NA", "N/A", "null", "")

STANDARD_CHECKS = (
    Check("id_not_null", "messages", "not_null", {"column": "id"}),
    Check("id_unique", "messages", "unique", {"column": "id"}, severity="warn"),
    Check(
        "template_is_rendered",
        "messages",
        "not_null",
        {"column": "rendered_content"},
        where="direction = 'outbound' AND message_type = 'template'",
        error_if="> 10",
    ),
    Check(
        "status_accepted",
        "statuses",
        "accepted_values",
        {"column": "status", "values": KNOWN_STATUSES},
        error_if="> 10",
    ),
    Check(
        "receipt_has_message",
        "statuses",
        "relationships",
        {"column": "message_id", "other": "messages", "other_column": "id"},
        error_if="> 100",
    ),
    Check(
        "updated_after_insert",
        "statuses",
        "expression_is_true",
        {"expression": "updated_at >= inserted_at"},
    ),
)


def check_suite_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Run the checks, store their failing rows and the overall outcome, and return a per-check summary."""
    suite_result = run_suite(
        SourceRegistry.at(spark, folder),
        checks,
        Warehouse.at(spark, output).path("checks"),
        resolve_run_time(run_time),
    )
    log.log(
        logging.INFO if suite_result.verdict == "pass" else logging.WARNING,
        "the checks' verdict is: %s",
        suite_result.verdict,
    )
    return suite_result.summary(spark)


def check_not_null_and_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check that receipt ids and UUIDs are each non-null and unique."""
    return groups.find_key_violations(table(spark, folder, "statuses"), ["id", "uuid"])


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Check that receipts are unique by message id, status and timestamp."""
    return groups.unique_combination(
        table(spark, folder, "statuses"), ["message_id", "status", "timestamp"]
    )


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Check that shared locations have a valid latitude and longitude, excluding the antimeridian."""
    rules = {
        "latitude": rows.is_out_of_range("latitude", -90, 90),
        "longitude": rows.is_out_of_range("longitude", -180, 180, inclusive=False),
    }
    return rows.find_failing_cells(
        table(spark, folder, "location_shares"), rules, keep=["share_id"]
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every status is a known value and no message body is a placeholder."""
    messages, statuses = read_loaded_tables(spark, folder)
    violations_by_rule = {
        "accepted": groups.accepted_values(statuses, "status", KNOWN_STATUSES),
        "not_accepted": groups.not_accepted_values(
            messages, "content", PLACEHOLDER_BODIES
        ),
    }
    return union_aligned(violations_by_rule, source_column="rule")


def check_not_empty_string(spark: SparkSession, folder: str) -> DataFrame:
    """Check that addresses and content are non-empty after trimming, and rendered content is non-empty."""
    rules = {
        name: rows.is_empty_string(name)
        for name in ("masked_addressees", "masked_from_addr", "content")
    }
    rules["rendered_content"] = rows.is_empty_string("rendered_content", trim=False)
    return rows.find_failing_cells(
        table(spark, folder, "messages"), rules, keep=["id", "uuid"]
    )


def check_expression_is_true(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each message satisfies ``external_timestamp <= inserted_at <= updated_at``."""
    timestamp_order_expr = (
        "updated_at >= inserted_at AND external_timestamp <= inserted_at"
    )
    failing_df = table(spark, folder, "messages").filter(
        rows.is_untrue(timestamp_order_expr)
    )
    return failing_df.select(
        "id", "uuid", "external_timestamp", "inserted_at", "updated_at"
    )


def check_at_least_one(spark: SparkSession, folder: str) -> DataFrame:
    """Check that there is at least one non-null ``last_status`` per sender and direction."""
    return groups.at_least_one(
        table(spark, folder, "messages"),
        "last_status",
        ["masked_from_addr", "direction"],
    )


def check_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Check that ``message_type`` is not constant for any addressee."""
    return groups.not_constant(
        table(spark, folder, "messages"), "message_type", ["masked_addressees"]
    )


def check_not_null_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """Check that 50% to 99% of messages have non-null content, per direction and message type."""
    messages = table(spark, folder, "messages")
    return groups.not_null_proportion(
        messages, "content", 0.5, 0.99, ["direction", "message_type"]
    )


def check_recency(
    spark: SparkSession, folder: str, run_time: datetime | None = None
) -> DataFrame:
    """Check that each service number has a receipt within the last day. ``stale_by_date`` compares dates only."""
    statuses = table(spark, folder, "statuses")
    stale_df = groups.recency(
        statuses,
        "inserted_at",
        "day",
        1,
        resolve_run_time(run_time),
        group_by=["number_id"],
    )
    return stale_df.withColumn(
        "stale_by_date", utc_date("most_recent") < utc_date("threshold")
    )


def check_distribution_drift(
    spark: SparkSession, folder: str, max_distance: float = 0.05
) -> DataFrame:
    """Check that week-over-week message type drift is within ``max_distance``, allowing for sampling noise."""
    return drift.distribution_drift(
        table(spark, folder, "messages"), "message_type", "inserted_at", max_distance
    )


def check_sequential_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Check that receipt ids increment by one, with no gaps or duplicates."""
    return sequences.sequential_values(table(spark, folder, "statuses"), "id")


def check_sequential_days(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each service number has receipts on every day between its first and last receipt."""
    return sequences.consecutive_days(
        table(spark, folder, "statuses"), "inserted_at", ["number_id"]
    )


def check_exclusive_ranges(
    spark: SparkSession, folder: str, gaps: Sequence[str] = tuple(sequences.GAP_RULES)
) -> DataFrame:
    """Check that each subscription's periods have valid bounds, do not overlap and satisfy each ``gaps`` mode."""
    periods = table(spark, folder, "subscriptions")
    failing_df = sequences.exclusive_ranges(
        periods, "valid_from", "valid_to", ["subscription_id"], gaps
    )
    column_renames = {
        "lower_bound": "valid_from",
        "upper_bound": "valid_to",
        "next_lower_bound": "next_from",
    }
    return failing_df.select(
        "gaps", "subscription_id", *column_renames, "bounds_ok", "next_ok"
    ).withColumnsRenamed(column_renames)


def check_exclusive_ranges_global(spark: SparkSession, folder: str) -> DataFrame:
    """Check that no receipt was updated after the next receipt was inserted, across all messages."""
    statuses = table(spark, folder, "statuses")
    return sequences.exclusive_ranges(
        statuses, "inserted_at", "updated_at", zero_length_allowed=True
    ).drop("gaps")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each sent or delivered receipt references an outbound message."""
    messages, statuses = read_loaded_tables(spark, folder)
    receipts = statuses.select(col("id").alias("status_id"), "message_id", "status")
    return tables.relationships(
        receipts,
        messages,
        "message_id",
        "id",
        "status IN ('sent', 'delivered')",
        "direction = 'outbound'",
    )


def check_receipt_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each receipt's ``message_id`` and ``message_uuid`` reference the same message."""
    messages, statuses = read_loaded_tables(spark, folder)
    receipts = statuses.select(
        col("id").alias("status_id"), "message_id", "message_uuid"
    )
    return tables.relationships(
        receipts, messages, ["message_id", "message_uuid"], ["id", "uuid"]
    )


def check_cardinality_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each message id has the same number of sent receipts and outbound rows."""
    return tables.cardinality_equality(
        *_read_outbound_and_sent(spark, folder), "id", "message_id"
    )


def check_equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    """Check that daily counts of sent receipts and outbound rows match. Passes if ``failures`` is 0."""
    day_dfs = (
        df.select(utc_date("inserted_at").alias("day"))
        for df in _read_outbound_and_sent(spark, folder)
    )
    return tables.with_failures(
        tables.equal_rowcount(*day_dfs, ["day"]), tables.EQUAL_ROWCOUNT_FAILURES_EXPR
    )


def check_fewer_rows_than(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each service number has fewer reads than deliveries per day. Passes if ``failures`` is 0."""
    statuses = table(spark, folder, "statuses")
    receipts = statuses.select(
        "status", col("number_id").alias("number"), utc_date("timestamp").alias("day")
    )
    reads, deliveries = (
        receipts.filter(col("status") == status) for status in ("read", "delivered")
    )
    counts_df = tables.fewer_rows_than(reads, deliveries, ["number", "day"])
    return tables.with_failures(counts_df, tables.FEWER_ROWS_FAILURES_EXPR)


def check_table_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the latest message export (a) contains the same rows as the previous export (b)."""
    previous_df, latest_df = read_last_two_exports(spark, folder, MESSAGES.source)
    return tables.with_failures(
        tables.equality(latest_df, previous_df), tables.EQUALITY_FAILURES_EXPR
    )


def check_last_status_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each message's ``last_status`` matches its latest receipt."""
    return find_stale_last_statuses(*read_loaded_tables(spark, folder))


def check_column_set(
    spark: SparkSession,
    folder: str,
    expected: Sequence[str] = (EXPORT_DATE, *STATUSES.columns),
) -> DataFrame:
    """Check that the receipt export has exactly the ``expected`` columns, ignoring order and case."""
    return tables.column_set(
        SourceRegistry.at(spark, folder).read(STATUSES.source, declared=False), expected
    )


def _read_outbound_and_sent(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    messages, statuses = read_loaded_tables(spark, folder)
    return messages.filter("direction = 'outbound'"), statuses.filter("status = 'sent'")
