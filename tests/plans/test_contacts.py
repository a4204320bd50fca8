"""Tests for conversation and contact reports, using synthetic messages and hand-computed results."""

from datetime import timedelta

from tallypost.plans.contacts import subscription_coverage, unreachable_contacts
from tallypost.plans.conversations import reply_latency, find_opt_out_violations
from tallypost.plans.history import message_history
from tests.comparing import collect_sorted_rows
from tests.made_up import START, at, message, make_receipt


def make_inbound_message(message_id, inserted_at, content="ok"):
    return message(
        message_id,
        inserted_at,
        content=content,
        direction="inbound",
        masked_from_addr="c1",
        masked_addressees="n1",
    )


def template(message_id, inserted_at, **fields):
    return message(message_id, inserted_at, message_type="template", **fields)


def test_reply_matches_latest_strictly_earlier_message_within_one_day(frame):
    replies = [
        make_inbound_message(3, at()),
        make_inbound_message(4, at(days=1)),
        make_inbound_message(5, at(1e-6, days=1)),
    ]
    latencies = reply_latency(
        frame(
            "messages",
            [message(1), message(2), message(9, masked_addressees="c2"), *replies],
        )
    )
    assert collect_sorted_rows(latencies) == [
        (3, None, None),
        (4, 2, 86_400_000_000),
        (5, None, None),
    ]


def test_opt_out_applies_per_service_number_until_opt_in(frame):
    messages = [
        template(1, at(10)),
        make_inbound_message(2, at(10), " Stop"),
        make_inbound_message(3, at(15), "do not start yet"),
        message(4, at(20)),
        template(5, at(20)),
        template(6, at(20), masked_from_addr="n2"),
        make_inbound_message(7, at(30), "START"),
        template(8, at(40)),
    ]
    assert collect_sorted_rows(
        find_opt_out_violations(frame("messages", messages))
    ) == [(5, "c1", "n1", at(20), 2, at(10))]


def test_unreachable_contacts_counts_only_failures_since_last_delivery(frame):
    statuses = {
        1: ["failed"],
        2: ["failed", "read"],
        3: ["failed"],
        4: ["sent"],
        5: ["failed", "failed"],
    }
    history = message_history(
        frame(
            "messages", [message(message_id, at(message_id)) for message_id in statuses]
        ),
        frame(
            "statuses",
            [
                make_receipt(message_id, status)
                for message_id in statuses
                for status in statuses[message_id]
            ],
        ),
    )
    assert collect_sorted_rows(unreachable_contacts(history, 2)) == [
        ("c1", at(2), at(3), 2)
    ]
    assert unreachable_contacts(history, 3).isEmpty()


def test_subscription_coverage_is_start_inclusive_and_end_exclusive(frame):
    monday = START.date()
    periods = [
        (
            1,
            "c1",
            "care",
            monday + timedelta(start_day),
            end_day and monday + timedelta(end_day),
        )
        for start_day, end_day in ((1, 4), (2, 3), (5, 4), (6, None))
    ]
    history = message_history(
        frame("messages", [template(day, at(days=day)) for day in range(7)]),
        frame("statuses", [make_receipt(3, "read")]),
    )
    coverage = subscription_coverage(history, frame("subscriptions", periods))
    assert collect_sorted_rows(coverage) == [
        (monday, False, 3, 0, 0.0),
        (monday, True, 4, 1, 0.25),
    ]
