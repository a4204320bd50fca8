"""Tests for retention storage reports and scan counts. Messages and corrupted cells are synthetic."""

import re
from unittest.mock import Mock

import pytest

from tallypost.jobs import loading
from tallypost.jobs.retention import vacuum_warehouse, storage_report
from tallypost.jobs.warehouse import Warehouse
from tallypost.queries import models, models_sql
from tallypost.sources import landing
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import MESSAGES, SHEETS
from tests.comparing import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import (
    EXPORT_DATES,
    make_export_rows,
    message,
    make_receipt,
    write_tables,
)

FIRST, SECOND, THIRD = EXPORT_DATES


@pytest.fixture(scope="module")
def sheets(tmp_path_factory):
    """Day one has duplicates and a null ID, day two a blank and a corrupted export, and day three only receipts."""
    messages = {
        FIRST: [message(1), message(1), message(None, content=None), {}],
        SECOND: [{}],
    }
    receipts = {
        FIRST: [make_receipt(1, "sent")],
        SECOND: [make_receipt(1, "sent", id="#REF!")],
        THIRD: [make_receipt(None, None)],
    }
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        message_sheet=[
            row for day, rows in messages.items() for row in make_export_rows(day, rows)
        ],
        status_sheet=[
            row for day, rows in receipts.items() for row in make_export_rows(day, rows)
        ],
    )


def test_storage_report_scans_files_once_for_live_and_stored_counts(spark, frame):
    scratch = Warehouse.at(spark)
    for n_rows in (3, 2):
        scratch.landing.land(
            MESSAGES,
            frame("message_sheet", make_export_rows(FIRST, [message(None)] * n_rows)),
        )
        scratch.replace("replaced", spark.range(n_rows))
    scratch.table("unpublished").stage(spark.range(4))
    tables = ["replaced", "unpublished", "unwritten"]

    before = collect_sorted_rows(storage_report(scratch, tables))
    assert before == [
        ("messages_20250708", 2, 5),
        ("replaced", 2, 5),
        ("unpublished", 0, 4),
        ("unwritten", 0, 0),
    ]
    vacuum_warehouse(scratch)
    after = collect_sorted_rows(storage_report(scratch, tables))
    assert after == [
        ("messages_20250708", 2, 2),
        ("replaced", 2, 2),
        ("unpublished", 0, 0),
        ("unwritten", 0, 0),
    ]
    scans = re.findall(
        r"^\(\d+\) Scan (\w+)",
        get_physical_plan(storage_report(scratch, ["replaced"])),
        re.MULTILINE,
    )
    assert scans == ["csv", "parquet"]


def test_export_lookup_by_date_avoids_aggregation(spark, sheets, monkeypatch):
    monkeypatch.setattr(
        loading, "single_value", single_value_spy := Mock(wraps=loading.single_value)
    )
    sources = SourceRegistry.at(spark, str(sheets))
    scratch = Warehouse.at(spark)
    landed_exports = [
        loading.land_export(sources, scratch, MESSAGES, day) for day in EXPORT_DATES
    ]
    assert [export and export.export_date for export in landed_exports] == [
        FIRST,
        SECOND,
        None,
    ]
    assert "Aggregate" not in get_physical_plan(*single_value_spy.call_args.args)


def test_reclaim_storage_lists_export_dates_once_per_sheet(spark, sheets, monkeypatch):
    export_dates_spy = Mock(wraps=models.export_dates)
    for module in (models, landing):
        monkeypatch.setattr(module, "export_dates", export_dates_spy)
    assert_tables_equal(
        models.reclaim_storage(spark, str(sheets)),
        run_sql(models_sql.RECLAIM_STORAGE, sheets),
    )
    assert export_dates_spy.call_count == len(SHEETS)
