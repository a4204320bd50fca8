"""Tests for message history and audit rules, using synthetic messages and hand-computed results."""

from datetime import timedelta
from hashlib import md5

import pytest

from tallypost.plans.audit import build_audit_entries
from tallypost.plans.completeness import completeness_report, sort_by_issue_count
from tallypost.plans.delivery import recent_history
from tallypost.plans.duplicates import duplicate_bursts, find_duplicate_messages
from tallypost.plans.history import latest_versions, message_history
from tests.comparing import collect_sorted_rows
from tests.made_up import at, message, make_receipt, make_uuid


def test_latest_versions_orders_by_insert_time_with_null_as_latest(frame):
    versions = [
        *(message(1, at(seconds), content=f"at {seconds}") for seconds in (5, 9, 7)),
        *(
            message(2, inserted_at, content=text)
            for inserted_at, text in ((at(9), "dated"), (None, "undated"))
        ),
        *(message(3, content=text) for text in ("tied a", "tied b")),
        *(message(None, at(seconds), content=f"no id {seconds}") for seconds in (1, 2)),
    ]
    latest = latest_versions(frame("messages", versions), ["content"])
    assert collect_sorted_rows(latest) == [
        (1, "at 9"),
        (2, "undated"),
        (3, "tied b"),
        (None, "no id 2"),
    ]


def test_history_uses_latest_timestamp_per_case_sensitive_status(frame):
    receipts = [
        make_receipt(1, "sent", at(0.2)),
        make_receipt(1, "sent", at(0.9)),
        make_receipt(1, "read", at(1.1)),
        make_receipt(1, "READ", at(50)),
        make_receipt(1, "deleted", None),
        make_receipt(None, "sent"),
        make_receipt(99, "sent"),
    ]
    history = message_history(
        frame("messages", map(message, [1, 2, None])), frame("statuses", receipts)
    )
    assert collect_sorted_rows(
        history.select("original_id", "sent_at", "seconds_to_read", "has_delete_log")
    ) == [
        (1, at(0.9), 1.0, 1),
        (2, None, None, 0),
        (None, None, None, 0),
    ]


@pytest.mark.parametrize("superseded_day", [12, 100])
def test_recent_history_cutoff_ignores_row_superseded_by_null_timestamp_version(
    frame, superseded_day
):
    days = {1: 2.9, 2: 3, 3: 10, 4: superseded_day}
    messages = frame(
        "messages",
        [
            *(message(message_id, at(days=day)) for message_id, day in days.items()),
            message(4, None),
        ],
    )
    recent = recent_history(
        messages, frame("statuses", [make_receipt(2, "read")]), timedelta(days=7), []
    )
    assert collect_sorted_rows(recent.select("original_id", "read_at")) == [
        (2, at()),
        (3, None),
    ]


def test_duplicates_require_gap_under_ten_seconds(frame):
    offsets = {1: 0, 2: 9.999999, 3: 19.999999, 4: 19.999999}
    identical_rows = [
        message(message_id, at(seconds), content="hi", masked_from_addr=None)
        for message_id, seconds in offsets.items()
    ]
    messages = frame(
        "messages",
        [*identical_rows, message(5, at(1), content="Hi", masked_from_addr=None)],
    )
    assert collect_sorted_rows(
        find_duplicate_messages(messages).select("message_id", "issue_details")
    ) == [
        (2, "Identical message found within 9.999999 seconds"),
        (4, "Identical message found within 0.000000 seconds"),
    ]
    assert collect_sorted_rows(
        duplicate_bursts(messages).select("keep_id", "row_count")
    ) == [(1, 2), (3, 2)]


def test_bursts_match_nulls_count_duplicates_and_skip_null_content_or_timestamp(frame):
    null_sender_fields = {"content": "", "masked_from_addr": None, "direction": None}
    rows = [
        *(
            message(message_id, at(seconds), **null_sender_fields)
            for message_id, seconds in ((None, -1), (7, -1), (2, 1))
        ),
        message(3, at(1), **{**null_sender_fields, "masked_from_addr": ""}),
        *(
            message(message_id, at(seconds), content="hi")
            for message_id, seconds in ((None, 109), (4, 111), (5, 121))
        ),
        *[message(6, at(500)), message(8, content=None), message(9, None)] * 2,
    ]
    bursts = duplicate_bursts(frame("messages", rows)).select(
        "first_at", "last_at", "row_count", "keep_id"
    )
    assert collect_sorted_rows(bursts) == [
        (at(-1), at(1), 3, 7),
        (at(109), at(111), 2, None),
        (at(500), at(500), 2, 6),
    ]
    assert duplicate_bursts(frame("messages", [])).isEmpty()


def test_audit_logs_each_issue_type_once_per_message(frame):
    messages = frame(
        "messages",
        [
            message(1),
            message(2, masked_addressees=""),
            message(3, direction="inbound", masked_from_addr=None),
            message(4, masked_addressees=" ", masked_from_addr=None),
        ],
    )
    receipts = frame(
        "statuses",
        [
            make_receipt(1, "sent", at(2)),
            make_receipt(1, "delivered", at(1.75)),
            make_receipt(1, "read"),
        ],
    )
    entries = build_audit_entries(
        messages, message_history(messages, receipts), at(days=1)
    )
    assert collect_sorted_rows(entries.drop("audit_id", "execution_at")) == [
        (
            make_uuid(1),
            "Logical Error",
            "Critical",
            "Message delivered 0.250000s before it was sent",
        ),
        (make_uuid(2), "Invalid Data", "High", "Outbound message with empty addressee"),
        (make_uuid(2), "Missing Data", "High", "Outbound message missing addressee"),
        (make_uuid(3), "Missing Data", "High", "Inbound message missing sender"),
    ]
    for audit_id, run_time, uuid, check_name, *_ in collect_sorted_rows(entries):
        assert (audit_id, run_time) == (
            md5(f"{uuid}-{check_name}".encode()).hexdigest(),
            at(days=1),
        )


def test_completeness_report_sorts_by_issue_count_descending(frame):
    messages = [
        message(1, external_timestamp=at(3_600)),
        message(2, external_timestamp=at(3_600.000001)),
        message(3, at(5), masked_from_addr="  "),
        message(4, rendered_content=""),
        message(None, None, masked_addressees=None),
    ]
    receipts = frame(
        "statuses", [make_receipt(message_id, None) for message_id in (1, 2, 3, None)]
    )
    report = sort_by_issue_count(
        completeness_report(frame("messages", messages), receipts, at())
    )
    assert report.select("message_id", "severity", "issue_description").collect() == [
        (
            None,
            "CRITICAL",
            "MISSING_ADDRESSEE, MISSING_EXTERNAL_TIMESTAMP, MISSING_STATUS_RECORDS",
        ),
        (4, "WARNING", "MISSING_OUTBOUND_CONTENT, MISSING_STATUS_RECORDS"),
        (3, "MINOR", "MISSING_SENDER"),
        (2, "MINOR", "FUTURE_EXTERNAL_TIMESTAMP"),
    ]
