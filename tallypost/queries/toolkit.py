"""Queries that apply the general-purpose operators and column functions to the messaging tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallypost.functions.keys import surrogate_key
from tallypost.functions.text import slugify
from tallypost.functions.times import add_interval, boundaries_between, week_start
from tallypost.functions.urls import url_host, url_parameter, url_path
from tallypost.jobs.warehouse import Warehouse
from tallypost.operators.columns import group_by_leading, nullify_empty_text, star
from tallypost.operators.dedupe import deduplicate
from tallypost.operators.lookups import single_value, top_values, value_counts
from tallypost.operators.ordered import ascending
from tallypost.operators.profile import profile_columns
from tallypost.operators.reshape import pivot_columns, pivot_discovered, unpivot
from tallypost.operators.series import generate_series
from tallypost.operators.union import union_aligned
from tallypost.parallel import map_concurrently
from tallypost.plans import delivery
from tallypost.queries.common import table
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import KNOWN_STATUSES, MESSAGES, TIMESTAMP
from tallypost.sources.values import get_top_source_values

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def column_profile(
    spark: SparkSession, folder: str, source: str = "messages"
) -> DataFrame:
    """Profile each column of a table, including null, empty and distinct value counts."""
    return profile_columns(table(spark, folder, source))


def select_columns_except(
    spark: SparkSession, folder: str, excluded: Sequence[str] = ()
) -> DataFrame:
    """Select receipt columns as ``src_<name>_raw``, omitting any ``excluded`` columns that are present."""
    statuses = SourceRegistry.at(spark, folder).read("statuses", declared=False)
    return statuses.select(*star(statuses, excluded, prefix="src_", suffix="_raw"))


def empty_text_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace empty strings in messages with null so missing values have a single representation."""
    return nullify_empty_text(
        SourceRegistry.at(spark, folder).read("messages", declared=False)
    )


def deduplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate receipts by message and status, keeping the earliest."""
    order_by = ascending("timestamp", "inserted_at")
    return deduplicate(
        table(spark, folder, "statuses"), ["message_id", "status"], order_by
    )


def pivot_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot receipt counts by status for each service number, adding distinct read and failed message counts."""
    distinct_count_options = {
        "aggregate": count_distinct,
        "then": col("message_id"),
        "otherwise": None,
    }
    return (
        table(spark, folder, "statuses")
        .groupBy("number_id")
        .agg(
            *pivot_columns("status", KNOWN_STATUSES, prefix="n_"),
            *pivot_columns(
                "status",
                ["read", "failed"],
                suffix="_messages",
                **distinct_count_options,
            ),
            *pivot_columns("status", ["sent"], prefix="n_not_", compare=operator.ne),
        )
    )


def pivot_discovered_values(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Dynamically pivot message type counts per direction, write the table and return it unpivoted."""
    column_name = slugify(concat(lit("n_"), "message_type"))
    pivoted = pivot_discovered(
        table(spark, folder, "messages"), ["direction"], "message_type", column_name
    )
    stored = Warehouse.at(spark, output).replace("message_types_by_direction", pivoted)
    return unpivot(
        stored,
        ["direction"],
        cast_to="long",
        field_name="column_name",
        value_name="message_count",
    )


def unpivot_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each message's categorical and boolean columns into rows of field name and string value."""
    timestamp_cols = [
        name
        for name, column_type in MESSAGES.columns.items()
        if column_type is TIMESTAMP
    ]
    address_cols = ["masked_addressees", "masked_author", "masked_from_addr"]
    excluded_cols = [
        "content",
        "rendered_content",
        "external_id",
        *address_cols,
        *timestamp_cols,
    ]
    return unpivot(
        table(spark, folder, "messages"), keep=["id", "uuid"], remove=excluded_cols
    )


def union_unlike_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Union selected columns of raw receipts, loaded receipts and messages, tagging each row with its source table."""
    return union_aligned(
        {
            name: table(spark, folder, name)
            for name in ("status_sheet", "statuses", "messages")
        },
        include=["ID", "status", "message_id", "direction", "export_date"],
        column_types={"export_date": "string"},
        where="id IS NOT NULL",
    )


def top_column_values(
    spark: SparkSession,
    folder: str,
    limit: int = 100,
    default: Sequence[str] | None = None,
) -> DataFrame:
    """Return the most frequent inbound message texts. If the table is missing, use ``default`` or raise if unset."""
    return get_top_source_values(
        SourceRegistry.at(spark, folder),
        "messages",
        "content",
        limit,
        "direction = 'inbound'",
        default,
    )


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate current and legacy surrogate keys by hashing each receipt's message ID, status and number ID."""
    key_cols = ["message_id", "status", "number_id"]
    keys = [
        surrogate_key(key_cols).alias("surrogate_key"),
        surrogate_key(key_cols, null_as_empty=True).alias("legacy_key"),
    ]
    return table(spark, folder, "statuses").select("id", *key_cols, *keys)


def slugify_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each free-text programme label with its slug and row count."""
    labels = table(spark, folder, "subscriptions").select(
        "programme", slugify("programme").alias("slug")
    )
    return group_by_leading(labels, 2).agg(count("*").alias("row_count"))


def safe_add_and_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each message's delivery and read durations, total and delivery share, tolerating missing receipts."""
    return delivery.delivery_phases(table(spark, folder, "statuses"))


def bucket_receipt_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipts by status and ingestion lag, using five-second buckets from 1 to 61 seconds."""
    statuses = table(spark, folder, "statuses")
    return delivery.receipt_lag_buckets(
        statuses, timedelta(seconds=1), timedelta(seconds=61), buckets=12
    )


def date_part_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Count the date part boundaries between each receipt's event time and insertion time.

    Also return the start of the event's week and the event time plus one month.
    """
    date_parts = ("second", "minute", "hour", "day", "month", "year")
    return table(spark, folder, "statuses").select(
        "id",
        "timestamp",
        "inserted_at",
        *(
            boundaries_between(part, "timestamp", "inserted_at").alias(f"diff_{part}s")
            for part in date_parts
        ),
        week_start("timestamp").alias("week_start"),
        add_interval("month", 1, "timestamp").alias("month_later"),
    )


def number_series(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the integers from 1 to the receipt count. Raise an error if there are no receipts."""
    return generate_series(spark, table(spark, folder, "statuses").count())


def url_host_and_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the host and path from each visited URL, tolerating malformed URLs."""
    visits = table(spark, folder, "link_visits")
    return visits.select(
        "visit_id", url_host("url").alias("host"), url_path("url").alias("path")
    )


def url_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the UTM campaign parameters from each visited URL."""
    visits = table(spark, folder, "link_visits")
    return visits.select(
        "visit_id",
        *(url_parameter("url", name).alias(name) for name in CAMPAIGN_PARAMETERS),
    )


def query_result_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Run receipt lookups concurrently and return one row of values that other jobs use as parameters."""
    statuses = table(spark, folder, "statuses")
    top_number_df = top_values(
        statuses, "number_id", 1, "number_id IS NOT NULL"
    ).select("value")
    expired_ids_df = (
        statuses.filter("status = 'expired' AND id IS NOT NULL")
        .select("id")
        .orderBy("id")
    )
    lookups = [
        lambda: single_value(statuses.agg(unix_micros(F.max("timestamp")))),
        lambda: single_value(top_number_df, default=-1),
        lambda: single_value(expired_ids_df, default=-1),
    ]
    values = map_concurrently(spark, operator.call, lookups)
    latest_receipt_micros, top_number_id, first_expired_id = (
        lit(value).cast("long") for value in values
    )
    status_counts = sort_array(collect_list(struct("value", "row_count")))
    return value_counts(statuses, "status", "status IS NOT NULL").agg(
        timestamp_micros(latest_receipt_micros).alias("newest_receipt"),
        top_number_id.alias("busiest_number"),
        first_expired_id.alias("first_expired"),
        status_counts["value"].alias("status_values"),
        status_counts["row_count"].alias("status_counts"),
    )
