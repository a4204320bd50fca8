"""Tests for the daily job's handling of rejected exports, interruptions and reruns. Corrupted cells are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallypost.functions.times import as_utc
from tallypost.jobs.models import Build, BuildFailed, build_models
from tallypost.jobs.refresh import refresh
from tallypost.jobs.retention import vacuum_warehouse, superseded
from tallypost.jobs.warehouse import AUDIT_LOG, DIMENSION, HISTORY, Warehouse
from tallypost.queries.ingest import (
    backfill_with_quarantine,
    load_messages,
    validate_exports,
)
from tallypost.sources.registry import MissingColumnsError, SourceRegistry
from tallypost.sources.schemas import SchemaMismatch
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    EXPORT_DATES,
    make_export_rows,
    message,
    make_receipt,
    make_uuid,
    write_tables,
)

FIRST, SECOND, THIRD = EXPORT_DATES
TABLES = ("messages", "statuses", HISTORY, DIMENSION, AUDIT_LOG)


@pytest.fixture(scope="module")
def sheets(tmp_path_factory):
    """The addressee is null for message 1 on day one and message 2 after that. The second receipt export is corrupted."""
    later_messages = [message(1), message(2, masked_addressees=None)]
    messages = {
        FIRST: [message(1, masked_addressees=None)],
        SECOND: later_messages,
        THIRD: later_messages,
    }
    receipts = {
        FIRST: [make_receipt(1, "sent")],
        SECOND: [make_receipt(1, "sent", id="#REF!")],
        THIRD: [make_receipt(1, "read")],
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


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path))


@pytest.fixture
def run(spark, sheets, warehouse):
    return lambda day, **options: refresh(
        spark, str(sheets), warehouse.root, as_utc(day), export_date=day, **options
    )


def versions(warehouse):
    return {name: warehouse.table(name).version for name in TABLES}


def read_audit_log(warehouse):
    return collect_sorted_rows(
        warehouse.table(AUDIT_LOG).read().select("related_uuid", "execution_at")
    )


def test_rejected_or_missing_export_leaves_tables_unchanged(run, warehouse):
    run(FIRST)
    versions_before = versions(warehouse)
    report = run(SECOND)
    assert report.outcome == "refused"
    assert [load.invalid_cells for load in report.loads] == [{}, {"id": 1}]
    assert run(FIRST.replace(day=9)).outcome == "missing"
    assert versions(warehouse) == versions_before


def test_interrupted_run_resumes_and_rerun_is_idempotent(
    run, warehouse, stop_before_publishing
):
    run(FIRST)
    stop_before_publishing(AUDIT_LOG)
    with pytest.raises(BuildFailed):
        run(THIRD)
    assert read_audit_log(warehouse) == [(make_uuid(1), as_utc(FIRST))]

    versions_at_failure = versions(warehouse)
    run(THIRD, resume=True)
    assert versions(warehouse) == {
        **versions_at_failure,
        AUDIT_LOG: versions_at_failure[AUDIT_LOG] + 1,
    }
    run(THIRD)
    assert read_audit_log(warehouse) == [
        (make_uuid(1), as_utc(FIRST)),
        (make_uuid(2), as_utc(THIRD)),
    ]
    assert collect_sorted_rows(
        warehouse.table(DIMENSION).read()
    ) == collect_sorted_rows(warehouse.table(HISTORY).read())


def test_resume_recovers_from_interruption_between_loads(
    run, warehouse, stop_before_publishing
):
    stop_before_publishing("statuses")
    with pytest.raises(InterruptedError):
        run(THIRD)
    assert not warehouse.table(HISTORY).exists
    run(THIRD, resume=True)
    assert warehouse.table(HISTORY).read().filter("read_at IS NOT NULL").count() == 1


def test_failed_model_skips_downstream_models(
    spark, odd_tables, warehouse, stop_before_publishing
):
    stop_before_publishing(HISTORY)
    with pytest.raises(BuildFailed) as exc_info:
        build_models(
            Build(SourceRegistry.at(spark, str(odd_tables)), warehouse, as_utc(FIRST))
        )
    assert [result.outcome for result in exc_info.value.results] == [
        "built",
        "built",
        "failed",
        "skipped",
        "skipped",
    ]
    assert spark.catalog.tableExists("stage_messages") and spark.catalog.tableExists(
        "stage_statuses"
    )
    assert not any(versions(warehouse).values())


def test_export_with_renamed_column_is_rejected_and_tables_are_unchanged(
    spark, warehouse, tmp_path
):
    for day in (FIRST, SECOND):
        sheets = {
            "message_sheet": make_export_rows(day, [message(1)]),
            "status_sheet": make_export_rows(day, [make_receipt(1, "sent")]),
        }
        input_dir = str(write_tables(tmp_path / "in", **sheets))
    latest_file = f"{input_dir}/message_sheet.parquet/part-2.parquet"
    pq.write_table(
        pq.read_table(latest_file).rename_columns({"content": "body"}), latest_file
    )

    assert (
        refresh(
            spark, input_dir, warehouse.root, as_utc(FIRST), export_date=FIRST
        ).outcome
        == "refreshed"
    )
    versions_before = versions(warehouse)
    report = refresh(spark, input_dir, warehouse.root, as_utc(SECOND))
    assert (report.outcome, report.loads[0].misfit) == (
        "refused",
        SchemaMismatch(missing=("content",), extra=("body",)),
    )
    assert load_messages(spark, input_dir, warehouse.root).isEmpty()
    assert versions(warehouse) == versions_before
    unloadable_df = (
        validate_exports(spark, input_dir)
        .filter("NOT loadable")
        .select("sheet", "export_date")
        .distinct()
    )
    assert collect_sorted_rows(unloadable_df) == [("message_sheet", SECOND)]
    with pytest.raises(MissingColumnsError, match="content"):
        backfill_with_quarantine(spark, input_dir)


def test_named_warehouse_lists_superseded_files_but_rejects_vacuum(run, warehouse):
    def list_live_files():
        return [
            file
            for name in TABLES
            for file in warehouse.table(name).read().inputFiles()
        ]

    def get_superseded_flags(files):
        superseded_dirs = [
            Path(path.removeprefix("file:")) for path in superseded(warehouse)
        ]
        return {
            Path(file.removeprefix("file://")).parent in superseded_dirs
            for file in files
        }

    run(FIRST)
    first_run_files = [file for file in list_live_files() if AUDIT_LOG not in file]
    run(FIRST)
    assert get_superseded_flags(first_run_files) == {True} and get_superseded_flags(
        list_live_files()
    ) == {False}
    assert [path[-5:] for path in superseded(warehouse) if "_20250708/" in path] == [
        "r0001",
        "r0001",
    ]
    with pytest.raises(PermissionError):
        vacuum_warehouse(warehouse)


def test_vacuum_of_scratch_warehouse_preserves_tables_and_is_idempotent(spark, sheets):
    scratch = Warehouse.at(spark)
    for day in (FIRST, THIRD):
        refresh(spark, str(sheets), scratch.root, as_utc(day), export_date=day)
    rows_before = [collect_sorted_rows(scratch.table(name).read()) for name in TABLES]
    assert vacuum_warehouse(scratch) and not vacuum_warehouse(scratch)
    assert [
        collect_sorted_rows(scratch.table(name).read()) for name in TABLES
    ] == rows_before
