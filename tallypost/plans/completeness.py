"""Find message rows whose fields are missing, implausible or inconsistent with their receipts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    element_at,
    least,
    lit,
    spark_partition_id,
)

from tallypost.functions.arguments import any_of
from tallypost.functions.text import is_blank, matching_labels
from tallypost.functions.times import to_micros, instant, micros_between
from tallypost.operators.dedupe import keep_first
from tallypost.operators.skew import find_hot_keys, salted_join
from tallypost.plans.history import latest_versions
from tallypost.quality.rows import is_unequal

# Allowed clock skew: how far the provider's clock may run ahead of ours.
CLOCK_TOLERANCE = timedelta(hours=1)
# Severities for rows with one, two, and three or more issues.
SEVERITY_LEVELS = ("MINOR", "WARNING", "CRITICAL")


def completeness_report(
    messages: DataFrame, statuses: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each message row that has ``issues``, with its issue count and severity.

    Message bodies and addresses are validated before the join with the receipts, so they are never shuffled.
    """
    columns = [
        "direction",
        "message_type",
        "inserted_at",
        "external_timestamp",
        "last_status",
        "last_status_timestamp",
    ]
    field_issues = _field_issues()
    is_outbound = col("direction") == "outbound"
    checked_df = messages.select(
        col("uuid").alias("message_uuid"),
        col("id").alias("message_id"),
        *columns,
        *(condition.alias(issue) for issue, condition in field_issues.items()),
    )
    candidates = checked_df.filter(is_outbound | any_of(map(col, field_issues)))
    uuids_with_receipts = (
        statuses.select("message_uuid").distinct().withColumn("has_receipt", lit(True))
    )
    issues = {issue: col(issue) for issue in field_issues}
    issues["MISSING_STATUS_RECORDS"] = is_outbound & col("has_receipt").isNull()
    issue_count = array_size("issues")
    severity = element_at(
        lit(list(SEVERITY_LEVELS)), least(issue_count, lit(len(SEVERITY_LEVELS)))
    )
    return (
        salted_join(
            candidates,
            uuids_with_receipts,
            ["message_uuid"],
            hot=find_hot_keys(checked_df, ["message_uuid"]),
        )
        .filter(any_of(issues.values()))
        .select(
            "message_uuid",
            "message_id",
            *columns,
            matching_labels(issues).alias("issues"),
        )
        .withColumns(
            {
                "issue_count": issue_count,
                "severity": severity,
                "issue_description": array_join("issues", ", "),
                "validation_timestamp": instant(run_time),
            }
        )
    )


def sort_by_issue_count(report: DataFrame) -> DataFrame:
    """Sort the report by issue count and then by insertion time, both descending."""
    # The last sort key lets a large number of tied rows spread across several tasks.
    order = [desc("issue_count"), desc_nulls_first("inserted_at"), "_origin"]
    return (
        report.withColumn("_origin", spark_partition_id())
        .orderBy(*order)
        .drop("_origin")
    )


def find_stale_last_statuses(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Find messages whose ``last_status`` (``actual``) differs from their latest receipt's status (``expected``)."""
    receipts = statuses.select("message_id", "timestamp", "id", "status").dropna(
        subset=["message_id", "timestamp", "status"]
    )
    latest = keep_first(
        receipts,
        ["message_id"],
        [desc("timestamp"), desc_nulls_last("id"), desc("status")],
    )
    actual = latest_versions(messages, ["last_status"]).toDF("original_id", "actual")
    expected = latest.select("message_id", "status").toDF("original_id", "expected")
    return actual.join(expected, "original_id").filter(is_unequal("actual", "expected"))


def _field_issues() -> dict[str, Column]:
    """Return the row-level checks keyed by issue name, in report order."""
    direction = col("direction")
    provider_time = col("external_timestamp")
    return {
        "MISSING_INBOUND_CONTENT": (direction == "inbound") & is_blank("content"),
        "MISSING_OUTBOUND_CONTENT": (direction == "outbound")
        & is_blank("rendered_content"),
        "MISSING_SENDER": is_blank("masked_from_addr"),
        "MISSING_ADDRESSEE": is_blank("masked_addressees"),
        "MISSING_EXTERNAL_TIMESTAMP": provider_time.isNull(),
        "FUTURE_EXTERNAL_TIMESTAMP": micros_between("inserted_at", provider_time)
        > to_micros(CLOCK_TOLERANCE),
        "INVALID_STATUS_TIMESTAMP": col("last_status_timestamp") < provider_time,
    }
