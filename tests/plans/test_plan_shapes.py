"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tallypost.plans.duplicates import duplicate_bursts
from tallypost.plans.history import latest_versions, message_history
from tallypost.queries import queries_by_name
from tallypost.queries.common import read_loaded_tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import at, message


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    queries = {
        **queries_by_name(),
        "history": lambda *args: message_history(*read_loaded_tables(*args)),
    }
    return lambda name: get_physical_plan(
        queries[name](session, str(data_dir / "sf0.001"))
    )


def count_plan_operators(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("history", 2, 2),
        ("audit_status_order", 2, 2),
        ("audit_routing", 1, 1),
        ("audit_duplicate_messages", 1, 1),
        ("duplicate_bursts", 1, 2),
        ("check_exclusive_ranges", 1, 1),
        ("check_cardinality_equality", 2, 1),
        ("check_not_empty_string", 1, 0),
        ("unpivot_message_fields", 1, 0),
    ],
)
def test_scan_and_shuffle_counts(plan, name, scans, shuffles):
    plan_text = plan(name)
    assert (
        count_plan_operators(plan_text, "Scan"),
        count_plan_operators(plan_text, "Exchange"),
    ) == (scans, shuffles)
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan_text)


def test_duplicate_check_does_not_shuffle_content(plan):
    shuffled_columns = re.search(
        r"\) Exchange\nInput.*", plan("audit_duplicate_messages")
    )[0]
    assert "content" not in shuffled_columns


def test_hot_key_burst_is_aggregated_before_shuffle_and_spans_midnight(
    frame, small_keys_are_hot
):
    # Synthetic test messages.
    before, after = (
        message(1, at(seconds, days=0.5), masked_from_addr=None) for seconds in (-1, 1)
    )
    bursts = duplicate_bursts(frame("messages", [*[before] * 50, after, message(2)]))
    assert re.search(
        r"partial_count.*\n(.+\n)*\n\(\d+\) Exchange", get_physical_plan(bursts)
    )
    assert collect_sorted_rows(bursts.select("keep_id", "row_count")) == [(1, 51)]


@pytest.mark.parametrize(
    "name",
    [
        "read_fraction",
        "weekly_user_trends",
        "audit_routing",
        "check_last_status_matches",
    ],
)
def test_report_prunes_unused_content_columns(plan, name):
    assert "content" not in plan(name)


def test_latest_versions_shuffles_content_only_to_break_ties(frame):
    tied_rows = [
        message(1, content="a", direction="outbound"),
        message(1, content="b", direction="inbound"),
    ]
    older_rows = [
        message(1, at(-1), content="c", direction="older"),
        message(2, at(-1), direction="older"),
        message(2),
    ]
    null_timestamp_rows = [
        message(None, None, content=None, direction="inbound"),
        message(None, None, content="z"),
    ]
    latest = latest_versions(
        frame("messages", [*tied_rows, *older_rows, *null_timestamp_rows]),
        ["direction"],
    )
    before_union, after_union = re.split(r"\(\d+\) Union", get_physical_plan(latest))
    assert (
        "BroadcastHashJoin" in before_union
        and "Exchange" in after_union
        and "content" not in after_union
    )
    assert collect_sorted_rows(latest) == [
        (1, "inbound"),
        (2, "outbound"),
        (None, "inbound"),
    ]


def test_date_filter_is_pushed_down_and_columns_are_pruned(plan):
    plan_text = plan("date_spine_daily_volume")
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(inserted_at", plan_text)
    assert "ReadSchema: struct<direction:string,inserted_at:timestamp>" in plan_text
