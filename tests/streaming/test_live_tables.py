"""Streaming tables converge to the same result regardless of row order, batching and interruptions.

The messages and the corrupted cell are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallypost.queries import streams_sql
from tallypost.queries.half_year import CLOSE
from tallypost.queries.streams import stream_load_statuses
from tallypost.sources.landing import LandingZone
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import STATUSES
from tallypost.streaming.duplicates import StreamingDuplicateAlerts
from tallypost.streaming.exports import StreamingExportArchive
from tallypost.streaming.history import StreamingMessageHistory, StreamingMessageIssues
from tallypost.streaming.receipts import (
    StreamingHourlyCounts,
    StreamingUndeliveredAlerts,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.made_up import (
    EXPORT_DATES,
    at,
    make_export_rows,
    message,
    generate_edge_case_tables,
    make_receipt,
    make_uuid,
    write_tables,
)

SOURCE_TABLES = ("messages", "statuses")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes source rows and processes them with a new streaming table instance."""

    def ingest(table_type, **rows_by_table):
        sources = SourceRegistry.at(
            spark, str(write_tables(tmp_path / "in", **rows_by_table))
        )
        table = table_type(spark, str(tmp_path / "live"))
        table.catch_up(*map(sources.read_stream, rows_by_table))
        return table

    return ingest


@pytest.mark.parametrize(
    ("table_type", "inputs", "last_written", "sql"),
    [
        pytest.param(
            StreamingMessageHistory,
            SOURCE_TABLES,
            "history",
            streams_sql.STREAM_MESSAGE_HISTORY,
            id="history",
        ),
        pytest.param(
            StreamingMessageIssues,
            SOURCE_TABLES,
            "issues",
            streams_sql.STREAM_OPEN_ISSUES,
            id="issues",
        ),
        pytest.param(
            StreamingUndeliveredAlerts,
            SOURCE_TABLES,
            "alerts",
            streams_sql.STREAM_UNDELIVERED_MESSAGES,
            id="undelivered",
        ),
        pytest.param(
            StreamingDuplicateAlerts,
            ["messages"],
            "alerts",
            streams_sql.STREAM_DUPLICATE_ALERTS,
            id="duplicates",
        ),
        pytest.param(
            StreamingHourlyCounts,
            ["statuses"],
            "counts",
            streams_sql.STREAM_HOURLY_STATUS_COUNTS,
            id="hourly",
        ),
    ],
)
def test_matches_sql_after_out_of_order_batches_and_restarts(
    feed, tmp_path, stop_before_publishing, table_type, inputs, last_written, sql
):
    rows_by_table = {name: generate_edge_case_tables()[name] for name in inputs}
    for rows in rows_by_table.values():
        random.Random(9).shuffle(rows)
    first_batch, second_batch, third_batch = (
        {name: rows[offset::3] for name, rows in rows_by_table.items()}
        for offset in range(3)
    )

    class FailBeforeCommitTable(table_type):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError("stopped after publishing")

    feed(table_type, **first_batch)
    stop_before_publishing(last_written)
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        feed(table_type, **second_batch)
    with pytest.raises(StreamingQueryException, match="stopped after publishing"):
        feed(FailBeforeCommitTable, **dict.fromkeys(inputs, ()))
    table = feed(table_type, **third_batch)
    result_df = (
        table.overdue(CLOSE)
        if table_type is StreamingUndeliveredAlerts
        else table.read()
    )
    assert_tables_equal(result_df, run_sql(sql, tmp_path / "in"))


def test_late_row_triggers_duplicate_alert_across_time_range_boundary(feed):
    boundary = datetime(2025, 3, 6, tzinfo=UTC)
    one_second = timedelta(seconds=1)
    assert (
        feed(
            StreamingDuplicateAlerts,
            messages=[message(2, boundary + one_second, content="hi")],
        )
        .read()
        .isEmpty()
    )
    table = feed(
        StreamingDuplicateAlerts,
        messages=[message(1, boundary - one_second, content="hi")],
    )
    assert collect_sorted_rows(table.read()) == [(2, make_uuid(2))]


def test_issue_closes_when_later_version_resolves_it(feed):
    table = feed(
        StreamingMessageIssues,
        messages=[message(1, masked_addressees=None)],
        statuses=[],
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "Missing Data", make_uuid(1), "High")
    ]
    assert (
        feed(StreamingMessageIssues, messages=[message(1, at(days=20))], statuses=[])
        .read()
        .isEmpty()
    )


def test_running_stream_retains_receipt_until_message_arrives(spark, tmp_path):
    sources = SourceRegistry.at(
        spark,
        str(write_tables(tmp_path, messages=[], statuses=[make_receipt(1, "read")])),
    )
    table = StreamingMessageHistory(spark, str(tmp_path / "live"))
    query = table.start(
        *(sources.read_stream(name, max_files_per_batch=1) for name in SOURCE_TABLES),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert table.read().isEmpty()
        write_tables(tmp_path, messages=[message(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read().select("original_id", "read_at")) == [
        (1, at())
    ]


def test_alert_fires_at_deadline_and_is_retracted_by_late_receipt(feed):
    table = feed(
        StreamingUndeliveredAlerts,
        messages=[message(1), message(2)],
        statuses=[make_receipt(2, "read", at(1, days=1))],
    )
    assert table.overdue(at(-1, days=1)).isEmpty()
    assert table.overdue(at(days=1)).count() == 2
    table = feed(
        StreamingUndeliveredAlerts,
        messages=[],
        statuses=[make_receipt(1, "delivered", at(days=1), inserted_at=at(days=30))],
    )
    assert collect_sorted_rows(table.overdue(at(days=30))) == [(2, at(days=1))]


def test_landed_files_load_exactly_once_and_new_revision_overwrites_export_date(
    spark, frame, tmp_path, stop_before_publishing
):
    landing_zone, (first_date, second_date, _) = (
        LandingZone(spark, str(tmp_path / "landing")),
        EXPORT_DATES,
    )

    def land_and_ingest(export_date, *ids):
        landing_zone.land(
            STATUSES,
            frame(
                "status_sheet",
                make_export_rows(export_date, [{"id": row_id} for row_id in ids]),
            ),
        )
        table = StreamingExportArchive(
            spark, str(tmp_path / "live"), STATUSES, landing_zone
        )
        loaded_df = table.catch_up(
            landing_zone.read_stream(STATUSES, max_files_per_batch=2)
        )
        return collect_sorted_rows(
            loaded_df.select("export_date", "id")
        ), collect_sorted_rows(table.archive.quarantined().select("id"))

    assert land_and_ingest(first_date, 1, 1, "one") == (
        [(first_date, 1), (first_date, 1)],
        [("one",)],
    )
    stop_before_publishing("archive")
    with pytest.raises(StreamingQueryException):
        land_and_ingest(second_date, 2)
    assert land_and_ingest(first_date, 3) == ([(first_date, 3), (second_date, 2)], [])
    assert land_and_ingest(first_date, None) == ([(second_date, 2)], [])


def test_revision_is_visible_only_after_all_files_are_read(spark, frame, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    visible_ids_per_batch = []

    class SpyExportArchive(StreamingExportArchive):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            visible_ids_per_batch.append(
                [row_id for (row_id,) in collect_sorted_rows(self.read().select("id"))]
            )

    for ids in ([1], [2, 3, 4]):
        rows = make_export_rows(EXPORT_DATES[0], [{"id": row_id} for row_id in ids])
        landing_zone.land(
            STATUSES, frame("status_sheet", rows).repartitionByRange(len(ids), "id")
        )
        table = SpyExportArchive(spark, str(tmp_path / "live"), STATUSES, landing_zone)
        table.catch_up(landing_zone.read_stream(STATUSES, max_files_per_batch=1))
    assert visible_ids_per_batch == [[1], [1], [1], [2, 3, 4]]


def test_only_changed_exports_land_as_new_revisions(spark, tmp_path):
    first_date, second_date, _ = EXPORT_DATES
    for row_id in (2, 3):
        sheet_rows = make_export_rows(first_date, [{"id": 1}]) + make_export_rows(
            second_date, [{"id": row_id}]
        )
        folder = write_tables(tmp_path / str(row_id), status_sheet=sheet_rows)
        loaded_df = stream_load_statuses(spark, str(folder), f"{tmp_path}/out")
    assert collect_sorted_rows(loaded_df.select("export_date", "id")) == [
        (first_date, 1),
        (second_date, 3),
    ]
    assert len(list(tmp_path.glob("out/landing/statuses_*/r*"))) == 3
