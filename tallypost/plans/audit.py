"""Message audit rules and the audit log entries built from their violations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    inline,
    lit,
    struct,
    when,
)

from tallypost.functions.arguments import any_of
from tallypost.functions.keys import surrogate_key
from tallypost.functions.text import is_null_or_empty, matching_labels
from tallypost.functions.times import instant, micros_between, format_seconds, utc_date
from tallypost.operators.skew import salted_join
from tallypost.plans.duplicates import find_duplicate_messages

# Issue types as they appear in the audit log, and their severities.
DUPLICATE = "Duplicate Record"
OUT_OF_ORDER = "Logical Error"
MISSING = "Missing Data"
INVALID = "Invalid Data"
SEVERITIES = {
    DUPLICATE: "High",
    OUT_OF_ORDER: "Critical",
    MISSING: "High",
    INVALID: "High",
}
# The required address column for each direction, and its label in the audit log.
REQUIRED_ADDRESSES = {
    "outbound": ("masked_addressees", "addressee"),
    "inbound": ("masked_sender", "sender"),
}

# History message fields required to evaluate the rules, and to report their violations.
RULE_FIELDS = ("direction", "masked_addressees", "masked_sender")
AUDITED_FIELDS = ("uuid", *RULE_FIELDS)


class AuditRule(NamedTuple):
    """A predicate that is true for an invalid history row, with a description of the violation."""

    name: str
    check_name: str
    is_broken: Column
    details: Column


def status_order_rules() -> list[AuditRule]:
    """Return rules that flag messages read or delivered before they were sent."""

    def build_rule(status: str) -> AuditRule:
        seconds_early = format_seconds(micros_between(f"{status}_at", "sent_at"))
        details = concat(
            lit(f"Message {status} "), seconds_early, lit("s before it was sent")
        )
        return AuditRule(
            status, OUT_OF_ORDER, col(f"{status}_at") < col("sent_at"), details
        )

    return [build_rule(status) for status in ("read", "delivered")]


def routing_rules() -> list[AuditRule]:
    """Return rules that require a contact address. An empty address is flagged as both missing and invalid."""
    rules = []
    for direction, (address, role) in REQUIRED_ADDRESSES.items():
        applies = col("direction") == direction
        subject = f"{direction.capitalize()} message"
        rules += [
            AuditRule(
                f"missing_{role}",
                MISSING,
                applies & is_null_or_empty(address),
                lit(f"{subject} missing {role}"),
            ),
            AuditRule(
                f"empty_{role}",
                INVALID,
                applies & (col(address) == ""),
                lit(f"{subject} with empty {role}"),
            ),
        ]
    return rules


def find_rule_violations(history: DataFrame, rules: Sequence[AuditRule]) -> DataFrame:
    """Return one row per message and violated rule, in a single pass over the history."""
    violations = [
        when(
            rule.is_broken,
            struct(
                lit(rule.name).alias("rule"),
                lit(rule.check_name).alias("check_name"),
                col("uuid").alias("related_uuid"),
                rule.details.alias("issue_details"),
            ),
        )
        for rule in rules
    ]
    invalid_df = history.filter(_any_rule_violated(rules))
    return invalid_df.select("original_id", inline(array(*violations))).filter(
        col("rule").isNotNull()
    )


def find_open_issues(history: DataFrame) -> DataFrame:
    """Return one row per message and issue type currently present in its history row."""
    issues = find_rule_violations(history, status_order_rules() + routing_rules())
    return issues.select(
        "original_id", "check_name", "related_uuid", _severity()
    ).distinct()


def build_audit_entries(
    messages: DataFrame, history: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one log entry per message UUID and issue type: duplicates in ``messages``, violations in ``history``."""
    issue_columns = ["related_uuid", "check_name", "issue_details"]
    duplicates = find_duplicate_messages(messages).withColumn(
        "check_name", lit(DUPLICATE)
    )
    violations = find_rule_violations(history, status_order_rules() + routing_rules())
    return (
        duplicates.select(*issue_columns)
        .unionByName(violations.select(*issue_columns))
        .groupBy("related_uuid", "check_name")
        .agg(F.min("issue_details").alias("issue_details"))
        .select(
            surrogate_key(["related_uuid", "check_name"]).alias("audit_id"),
            instant(run_time).alias("execution_at"),
            "related_uuid",
            "check_name",
            _severity(),
            "issue_details",
        )
    )


def with_audit_checks(history: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add ``audit_checks``: the issue types logged for each message's UUID, in alphabetical order."""
    checks = matching_labels(
        {check: bool_or(col("check_name") == check) for check in sorted(SEVERITIES)}
    )
    checks_df = audit_log.groupBy(col("related_uuid").alias("uuid")).agg(
        checks.alias("audit_checks")
    )
    empty_array = array().cast("array<string>")
    return salted_join(history, checks_df, ["uuid"]).withColumn(
        "audit_checks", coalesce("audit_checks", empty_array)
    )


def daily_issue_rates(history: DataFrame) -> DataFrame:
    """Count messages with ordering or routing issues per UTC day, and compute the fraction with either."""
    has_order_issue = _any_rule_violated(status_order_rules())
    has_routing_issue = _any_rule_violated(routing_rules())
    return history.groupBy(utc_date("message_created_at").alias("day")).agg(
        count("*").alias("message_count"),
        count_if(has_order_issue).alias("logical_errors"),
        count_if(has_routing_issue).alias("missing_routing"),
        (count_if(has_order_issue | has_routing_issue) / count("*")).alias(
            "issue_rate"
        ),
    )


def _any_rule_violated(rules: Sequence[AuditRule]) -> Column:
    return any_of(rule.is_broken for rule in rules)


def _severity() -> Column:
    severities = create_map(
        *(lit(text) for pair in SEVERITIES.items() for text in pair)
    )
    return severities[col("check_name")].alias("severity")
