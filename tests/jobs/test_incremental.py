"""Tests that incremental jobs produce the same results as a full refresh."""

import random
import re

import pytest

from tallypost.jobs import audit_log
from tallypost.jobs.audit_log import AuditLog
from tallypost.jobs.contacts import ContactDimension
from tallypost.jobs.history import StoredHistory
from tallypost.plans.audit import build_audit_entries, find_open_issues
from tallypost.plans.history import history_from_aggregates, message_history
from tallypost.queries import queries_by_name
from tallypost.queries.models import message_history_incremental
from tallypost.sources import incremental
from tallypost.sources.incremental import DerivedTable, IdRangePartitioning
from tallypost.sources.stored import StoredTable
from tests.comparing import assert_tables_equal, get_physical_plan, collect_sorted_rows
from tests.made_up import (
    at,
    message,
    generate_edge_case_tables,
    make_receipt,
    make_uuid,
    write_tables,
)


def test_history_with_out_of_order_and_replayed_batches_matches_full_refresh(
    spark, frame, tmp_path
):
    tables = {
        name: generate_edge_case_tables()[name] for name in ("messages", "statuses")
    }
    for rows in tables.values():
        random.Random(8).shuffle(rows)
    for batch_index in (2, 0, 2, 1):
        history = StoredHistory(spark, str(tmp_path), ids_per_range=50)
        history.merge(
            *(frame(name, rows[batch_index::3]) for name, rows in tables.items())
        )
    assert_tables_equal(
        history.read(),
        message_history(*(frame(name, rows) for name, rows in tables.items())),
    )


def test_incremental_loads_merge_into_same_history(spark, tmp_path):
    for day, rows in enumerate([([], [make_receipt(1, "read")]), ([message(1)], [])]):
        input_dir = write_tables(
            tmp_path / str(day), messages=rows[0], statuses=rows[1]
        )
        history = message_history_incremental(
            spark, str(input_dir), str(tmp_path / "warehouse"), borders=()
        )
    assert collect_sorted_rows(history.select("original_id", "read_at")) == [(1, at())]


@pytest.mark.parametrize(
    "name", ["audit_log_incremental", "upsert_exports_by_key", "stream_load_statuses"]
)
def test_rerun_into_same_warehouse_is_idempotent(spark, odd_tables, tmp_path, name):
    first, second = (
        queries_by_name()[name](spark, str(odd_tables), str(tmp_path)) for _ in range(2)
    )
    assert_tables_equal(second, first)


def test_audit_detects_issues_from_late_rows_and_retains_earlier_entries(
    spark, frame, tmp_path, stop_before_publishing
):
    messages, receipts = [message(1)], [make_receipt(1, "sent", at(5))]

    def run_audit(day):
        log = AuditLog(StoredTable(spark, f"{tmp_path}/log"))
        log.audit_new_rows(
            frame("messages", messages), frame("statuses", receipts), at(days=day)
        )
        assert log.audited_until == at(days=day)
        return collect_sorted_rows(
            log.read().select("related_uuid", "check_name", "execution_at")
        )

    messages.append(message(2, at(-1, days=10), content="twice"))
    assert run_audit(day=10) == []

    messages += [
        message(3, at(1, days=10), content="twice"),
        message(4, at(days=15), masked_addressees=None),
    ]
    receipts.append(make_receipt(1, "read", at(1), inserted_at=at(days=15)))
    stop_before_publishing("log")
    with pytest.raises(InterruptedError):
        run_audit(day=20)
    issues = {1: "Logical Error", 3: "Duplicate Record", 4: "Missing Data"}
    expected = [
        (make_uuid(message_id), issue, at(days=20))
        for message_id, issue in issues.items()
    ]
    assert run_audit(day=20) == run_audit(day=20) == expected

    messages.append(message(4, at(days=25)))
    assert run_audit(day=30) == expected


def test_late_and_updated_rows_are_audited_regardless_of_timestamp(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(audit_log, "MAX_PIECES", 2)
    table = StoredTable(spark, f"{tmp_path}/log")
    messages = [
        message(1000),
        message(2000),
        message(3000, at(1, days=1), content="twice"),
        message(9000, at(days=5)),
    ]
    receipts = [make_receipt(2000, "sent", at(5)), make_receipt(2000, "read", at(6))]

    def run_audit(day):
        input_dfs = frame("messages", messages), frame("statuses", receipts)
        AuditLog(table).audit_new_rows(*input_dfs, at(days=day))
        assert_tables_equal(
            table.read(),
            build_audit_entries(input_dfs[0], message_history(*input_dfs), at(days=61)),
        )
        return collect_sorted_rows(table.read().select("related_uuid", "check_name"))

    assert run_audit(day=60) == []
    messages[0] = message(1000, masked_addressees=None)
    receipts[1] = make_receipt(2000, "read", at(4), inserted_at=at(6))
    messages += [
        message(4000, at(days=2), masked_addressees=None),
        message(5000, at(-1, days=1), content="twice"),
    ]
    issues = {
        1000: "Missing Data",
        2000: "Logical Error",
        3000: "Duplicate Record",
        4000: "Missing Data",
    }
    assert (
        run_audit(day=61)
        == run_audit(day=62)
        == [(make_uuid(message_id), issue) for message_id, issue in issues.items()]
    )
    assert table.pieces("all") <= 2


def test_late_receipt_writes_only_one_row_to_large_history(spark, frame, tmp_path):
    history = StoredHistory(spark, str(tmp_path))
    history.merge(frame("messages", map(message, range(5000))), frame("statuses", []))
    history.merge(
        frame("messages", []), frame("statuses", [make_receipt(7, "read", at(days=40))])
    )
    assert history.table.stored.read_every_file().count() == 5000 + 1
    assert collect_sorted_rows(
        history.read().filter("read_at IS NOT NULL").select("original_id")
    ) == [(7,)]


def test_batch_is_not_reshuffled_for_new_partitions(spark, frame, tmp_path):
    history = StoredHistory(spark, f"{tmp_path}/history", ids_per_range=10)
    plans = []
    derived_table = DerivedTable(
        spark, f"{tmp_path}/follower", IdRangePartitioning("id", 10)
    )

    def derive(aggregates):
        plans.append(get_physical_plan(aggregates))
        return aggregates.select("id", "read_at")

    for ids in ([1, 1, None, None], [11]):
        history.merge(
            frame("messages", map(message, ids)),
            frame("statuses", [make_receipt(ids[0], "read")]),
        )
        derived_table.follow(history.table, derive)
    assert collect_sorted_rows(derived_table.read()) == [
        (1, at()),
        (11, at()),
        (None, None),
    ]
    assert [re.findall("Exchange|Join", plan) for plan in plans] == [[], []]


@pytest.mark.parametrize("max_pieces", [2, 32])
def test_issues_update_for_batches_spanning_new_and_existing_partitions(
    spark, frame, tmp_path, monkeypatch, max_pieces
):
    monkeypatch.setattr(incremental, "MAX_PIECES", max_pieces)
    history = StoredHistory(spark, f"{tmp_path}/history", ids_per_range=10)
    issues = DerivedTable(
        spark, f"{tmp_path}/issues", IdRangePartitioning("original_id", 10)
    )

    def merge_batch(messages, receipts=()):
        history.merge(frame("messages", messages), frame("statuses", receipts))
        issues.follow(
            history.table,
            lambda aggregates: find_open_issues(history_from_aggregates(aggregates)),
        )
        return collect_sorted_rows(issues.read().select("original_id", "check_name"))

    assert merge_batch([]) == []
    messages_without_addressee = [
        message(message_id, masked_addressees=None, content=None)
        for message_id in (1, 1, 2, None)
    ]
    assert merge_batch(messages_without_addressee, [make_receipt(3, "read")]) == [
        (message_id, "Missing Data") for message_id in (1, 2, None)
    ]
    next_batch = [
        message(1, at(1)),
        message(3),
        message(None, at(-1)),
        message(11, masked_addressees=""),
    ]
    open_issues = [
        (2, "Missing Data"),
        (3, "Logical Error"),
        (11, "Invalid Data"),
        (11, "Missing Data"),
    ]
    assert merge_batch(next_batch, [make_receipt(3, "sent", at(1))]) == [
        *open_issues,
        (None, "Missing Data"),
    ]
    assert (
        merge_batch([message(None, None), message(2, at(-1)), message(21)])
        == open_issues
    )


def test_contact_dimension_reflects_late_receipts_and_reassigned_messages(
    spark, frame, tmp_path, stop_before_publishing
):
    def merge_batch(messages, receipts=()):
        dimension = ContactDimension(spark, str(tmp_path), partitions=2)
        dimension.merge(frame("messages", messages), frame("statuses", receipts))
        target_contacts = dimension.read().filter("masked_contact LIKE 'c%'")
        counts = collect_sorted_rows(
            target_contacts.select(
                "masked_contact",
                "inbound_messages",
                "outbound_messages",
                "read_messages",
            )
        )
        return counts, dimension.table.last_batch_rows().count()

    unrelated_messages = [
        message(message_id, masked_addressees=f"other {message_id}")
        for message_id in range(10, 500)
    ]
    reply = message(3, direction="inbound", masked_from_addr="c2")
    initial_batch = [
        message(1),
        message(2, masked_addressees="c2"),
        reply,
        *unrelated_messages,
    ]
    assert merge_batch(initial_batch)[0] == [("c1", 0, 1, 0), ("c2", 1, 1, 0)]

    stop_before_publishing("contacts")
    with pytest.raises(InterruptedError):
        merge_batch([message(1, at(1), masked_addressees="c3")])
    for _ in range(2):
        counts, rows_written = merge_batch([], [make_receipt(2, "read")])
        assert counts == [("c2", 1, 1, 1), ("c3", 0, 1, 0)] and rows_written <= 2
