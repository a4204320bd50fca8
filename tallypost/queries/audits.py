"""Message data quality queries: the audit log, individual audit rules and related reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallypost.functions.times import as_utc, instant
from tallypost.jobs.audit_log import AuditLog
from tallypost.jobs.warehouse import AUDIT_LOG, Warehouse
from tallypost.plans import audit, completeness, conversations, duplicates
from tallypost.queries.common import (
    get_message_history,
    get_latest_messages,
    read_loaded_tables,
    resolve_run_time,
    table,
)


def audit_log_full(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Audit all rows and log one entry per message UUID and issue type."""
    audit_log = AuditLog(Warehouse.at(spark, output).table(AUDIT_LOG))
    history = get_message_history(spark, folder, *audit.AUDITED_FIELDS)
    audit_log.add(
        audit.build_audit_entries(
            table(spark, folder, "messages"), history, resolve_run_time(run_time)
        )
    )
    return audit_log.read()


def audit_log_incremental(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
    earlier_runs: Sequence[datetime] = (),
) -> DataFrame:
    """Audit changes since the last run with the same ``output`` and return the audit log.

    Each entry records the time of the run that first detected it. Any missed ``earlier_runs`` are
    backfilled first, each using the rows inserted before its run time.
    """
    audit_log = AuditLog(Warehouse.at(spark, output).table(AUDIT_LOG))
    messages, statuses = read_loaded_tables(spark, folder)
    for backfill_time in map(as_utc, earlier_runs):
        if audit_log.audited_until and backfill_time <= audit_log.audited_until:
            continue
        is_before_run = col("inserted_at") < instant(backfill_time)
        audit_log.audit_new_rows(
            messages.filter(is_before_run),
            statuses.filter(is_before_run),
            backfill_time,
        )
    audit_log.audit_new_rows(messages, statuses, resolve_run_time(run_time))
    return audit_log.read()


def audit_duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows inserted less than ten seconds after a row with the same sender, content and direction."""
    return duplicates.find_duplicate_messages(table(spark, folder, "messages"))


def audit_status_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose read or delivered timestamp precedes their sent timestamp."""
    return audit.find_rule_violations(
        get_message_history(spark, folder, "uuid"), audit.status_order_rules()
    ).drop("check_name")


def audit_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose latest version is missing the addressee (outbound) or sender (inbound)."""
    return audit.find_rule_violations(
        get_latest_messages(spark, folder, *audit.AUDITED_FIELDS), audit.routing_rules()
    ).drop("rule")


def audit_opt_outs(spark: SparkSession, folder: str) -> DataFrame:
    """Return template messages sent to contacts who had opted out of that service number."""
    return conversations.find_opt_out_violations(table(spark, folder, "messages"))


def completeness_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the table of message rows with missing or invalid fields and return it by descending issue count."""
    report = completeness.completeness_report(
        *read_loaded_tables(spark, folder), resolve_run_time(run_time)
    )
    return completeness.sort_by_issue_count(
        Warehouse.at(spark, output).replace("completeness_report", report)
    )


def daily_issue_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count and proportion of messages with status order or routing issues."""
    return audit.daily_issue_rates(
        get_message_history(spark, folder, "message_created_at", *audit.RULE_FIELDS)
    )


def duplicate_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each burst of duplicate messages with its row count and the id to keep."""
    return duplicates.duplicate_bursts(table(spark, folder, "messages"))


def message_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each message id to a cluster of ids linked by shared UUIDs or provider ids."""
    return duplicates.identity_clusters(table(spark, folder, "messages"))
