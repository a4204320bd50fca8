"""Check reports on a small synthetic dataset against hand-calculated results."""

import math
from datetime import date

import pytest

from tallypost.queries import queries_by_name
from tests.comparing import collect_sorted_rows
from tests.made_up import at, message, make_receipt, write_tables

FIRST_WEEK = date(2025, 3, 3)
SECOND_WEEK = date(2025, 3, 10)


def reply(message_id, inserted_at, contact, **fields):
    return message(
        message_id,
        inserted_at,
        direction="inbound",
        masked_from_addr=contact,
        masked_addressees="n1",
        **fields,
    )


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a named query on the example dataset and collects its sorted rows.

    A template is sent to three contacts: c1 reads it, c2 receives it without reading it, and
    delivery to c3 fails. Both c1 and c2 reply.
    """
    template = {"message_type": "template", "content": "Hello {name}"}
    messages = [
        message(1, at(0), **template, rendered_content="Hello A", last_status="read"),
        message(
            2,
            at(1),
            **template,
            rendered_content="Hello B",
            masked_addressees="c2",
            last_status="sent",
        ),
        message(3, at(2), **template, rendered_content=None, masked_addressees="c3"),
        reply(4, at(600), "c1", rendered_content="<media OMITTED>"),
        reply(5, at(days=2), "c2"),
        reply(6, at(days=8), "c1"),
    ]
    status_offsets = {
        1: {"sent": 0, "delivered": 10, "read": 40},
        2: {"sent": 1, "delivered": 21},
        3: {"sent": 2, "failed": 7},
    }
    receipts = [
        make_receipt(message_id, status, at(seconds))
        for message_id in status_offsets
        for status, seconds in status_offsets[message_id].items()
    ]
    link = "https://a.example/?utm_campaign=spring"
    visits = [
        (1, 1, "c1", at(), link),
        (1, 1, "c1", at(), link),
        (2, 1, "c1", at(), link),
        (3, 2, "c2", at(), link),
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        messages=messages,
        statuses=receipts,
        link_visits=[*visits, (4, 99, "c1", at(), "a.example")],
        location_shares=[
            (1, "c1", at(5), 1.0, 0.0),
            (2, "c1", at(0), 0.0, 0.0),
            (3, "c1", at(2), 95.0, 0.0),
        ],
    )
    return lambda query_name, *columns: collect_sorted_rows(
        queries_by_name()[query_name](spark, str(folder)).select(*columns or "*")
    )


def test_weekly_user_trends(result):
    assert result("weekly_user_trends") == [
        (FIRST_WEEK, 3, 4, 7, 2),
        (SECOND_WEEK, 1, 1, 2, 1),
    ]


def test_weekly_retention(result):
    assert result("weekly_retention") == [
        (FIRST_WEEK, 0, 2, 1.0),
        (FIRST_WEEK, 1, 1, 0.5),
    ]


def test_delivery_funnel(result):
    assert result("delivery_funnel_weekly") == [
        (FIRST_WEEK, "template", 3, 3, 2, 1, 1, 2 / 3, 1 / 2)
    ]


def test_template_performance_excludes_failed_messages_from_read_rate(result):
    assert result("template_performance") == [("Hello {name}", 3, 3, 1, 0.5, 40.0)]


def test_status_transitions(result):
    expected = [
        ("delivered", "read", 1, 30.0),
        ("sent", "delivered", 2, 15.0),
        ("sent", "failed", 1, 5.0),
    ]
    assert result("status_transitions") == [*expected, (None, "sent", 3, None)]


def test_campaign_link_report_deduplicates_visits(result):
    assert result("campaign_link_report") == [
        ("spring", "template", 3, 2, 2),
        (None, None, 1, 1, 1),
    ]


def test_last_status_check_flags_stale_values_and_ignores_missing(result):
    assert result("check_last_status_matches") == [(2, "sent", "delivered")]


def test_timeline_falls_back_to_unrendered_content(result):
    bodies = [
        "Hello A",
        "Hello B",
        "Hello {name}",
        "<media OMITTED>",
        "body 5",
        "body 6",
    ]
    assert result("message_timeline", "message_id", "message") == list(
        enumerate(bodies, start=1)
    )


def test_clean_messages(result):
    expected = [
        (1, 7, False),
        (2, 7, False),
        (3, 12, False),
        (4, 15, True),
        (5, 6, False),
        (6, 6, False),
    ]
    assert (
        result("clean_messages", "message_id", "message_length", "has_media")
        == expected
    )


def test_haversine_distance_skips_invalid_coordinates(result):
    miles = 3961 * math.pi / 180
    assert result("haversine_between_shares") == [
        pytest.approx((1, 2, miles, miles * 1.60934)),
        (2, None, None, None),
    ]


def test_safe_add_and_divide_handles_null_durations(result):
    assert result("safe_add_and_divide") == [
        (1, 10, 30, 40, 0.25),
        (2, 20, None, 20, 1.0),
        (3, None, None, 0, None),
    ]


def test_time_to_read_curve_keeps_unread_message_in_risk_set(result):
    assert result("time_to_read_curve")[0] == ("template", 1, 2, 1, 0.5)


def test_conversation_session_ends_after_one_day_of_inactivity(result):
    assert result(
        "conversation_sessions",
        "started_at",
        "ended_at",
        "message_count",
        "inbound_count",
    ) == [
        (at(0), at(600), 2, 1),
        *((timestamp, timestamp, 1, 0) for timestamp in (at(1), at(2))),
        *((timestamp, timestamp, 1, 1) for timestamp in (at(days=2), at(days=8))),
    ]


def test_daily_report_infers_date_range_from_data(result):
    assert [
        total
        for _, total in result("date_spine_daily_volume", "date_day", "total_rows")
    ] == [4, 0, 1, *[0] * 5, 1]


def test_issue_rate_counts_message_with_multiple_issues_once(spark, tmp_path):
    messages = [
        message(1, masked_addressees=""),
        message(2),
        message(3, masked_addressees=None),
        message(4),
    ]
    write_tables(
        tmp_path,
        messages=messages,
        statuses=[make_receipt(1, "sent", at(2)), make_receipt(1, "read", at(1))],
    )
    assert collect_sorted_rows(
        queries_by_name()["daily_issue_rates"](spark, str(tmp_path))
    ) == [(FIRST_WEEK, 4, 1, 2, 0.5)]


def test_lookups_handle_high_cardinality_statuses(spark, tmp_path):
    write_tables(tmp_path, statuses=[make_receipt(1, f"{i:05}") for i in range(10_001)])
    row = queries_by_name()["query_result_lookups"](spark, str(tmp_path)).first()
    assert row.status_values == [f"{i:05}" for i in range(10_001)] and set(
        row.status_counts
    ) == {1}
