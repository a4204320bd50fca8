"""Tests for strict loading, the export archive and snapshots. The malformed cells and rows are synthetic."""

from unittest.mock import patch

import pytest

from tallypost.jobs.archive import ExportArchive
from tallypost.jobs.loading import land_export, load_latest_export
from tallypost.jobs.snapshot import Snapshot
from tallypost.jobs.warehouse import Warehouse
from tallypost.operators.skew import find_hot_keys
from tallypost.plans.staging import stage_statuses
from tallypost.sources.landing import ExportNotFoundError
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import STATUSES, SchemaMismatch
from tallypost.sources.sheets import MALFORMED
from tests.comparing import collect_sorted_rows
from tests.made_up import EXPORT_DATES, make_export_rows, make_uuid

FIRST, SECOND, THIRD = EXPORT_DATES
COLUMNS = list(STATUSES.columns)


@pytest.fixture
def load_file(spark, tmp_path):
    def write_and_load(*rows):
        (tmp_path / "landing").mkdir()
        (tmp_path / "landing" / "statuses_20250708.tsv").write_text(
            "\n".join(map("\t".join, rows))
        )
        return load_latest_export(Warehouse.at(spark, str(tmp_path)), STATUSES)

    return write_and_load


def test_load_raises_when_no_export_has_landed(spark, tmp_path):
    with pytest.raises(ExportNotFoundError):
        load_latest_export(Warehouse.at(spark, str(tmp_path)), STATUSES)


def test_lands_and_loads_latest_csv_download(spark, tmp_path):
    for export_date, line in (
        (FIRST, "1,sent,,,,,,,"),
        (SECOND, '2,"a ""quote"",\nand a line",,,,,,,'),
    ):
        csv_path = tmp_path / "downloads" / f"export_date={export_date}" / "sheet.csv"
        csv_path.parent.mkdir(parents=True)
        csv_path.write_bytes("\r\n".join([",".join(COLUMNS), line, "," * 8]).encode())
    warehouse = Warehouse.at(spark, str(tmp_path))
    land_export(
        SourceRegistry(spark, locations={"status_sheet": f"csv:{tmp_path}/downloads"}),
        warehouse,
        STATUSES,
    )
    assert not load_latest_export(warehouse, STATUSES).refused
    assert collect_sorted_rows(
        warehouse.table("statuses").read().select("id", "status")
    ) == [(2, 'a "quote",\nand a line')]


def test_rejects_export_when_rows_have_wrong_field_count(spark, load_file, tmp_path):
    report = load_file(
        COLUMNS,
        ["1", *[""] * 8],
        ["2", "sent"],
        ["3", *[""] * 8, "surplus"],
        [*[""] * 9, "surplus"],
    )
    assert (report.rows, report.invalid_cells) == (4, {MALFORMED: 3})
    assert not Warehouse.at(spark, str(tmp_path)).table("statuses").exists


def test_rejects_renamed_column_and_reports_schema_mismatch(load_file):
    report = load_file(["number", *COLUMNS[1:]], ["1", *[""] * 8])
    assert report.refused and report.misfit == SchemaMismatch(
        missing=("id",), extra=("number",)
    )


def test_load_records_hot_keys_so_staging_skips_skew_detection(
    spark, load_file, tmp_path, small_keys_are_hot
):
    rows = [
        [
            str(status_id),
            "sent",
            "",
            "",
            make_uuid(status_id % 2 and status_id),
            *[""] * 4,
        ]
        for status_id in range(200)
    ]
    load_file(COLUMNS, *rows)
    sources = Warehouse.at(spark, str(tmp_path)).sources
    statuses = sources.read("statuses")
    hot_keys = sources.hot_messages("statuses")
    assert (
        hot_keys == find_hot_keys(statuses, ["message_uuid"]) and hot_keys.rows == 100
    )
    with patch("tallypost.operators.ordered.find_hot_keys", side_effect=AssertionError):
        staged_df = stage_statuses(statuses, hot_keys)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        stage_statuses(statuses)
    )


def test_reordered_columns_raise_instead_of_loading_by_position(load_file):
    with pytest.raises(Exception, match="header does not conform"):
        load_file(COLUMNS[::-1], ["1"] * 9)


def test_backfill_quarantines_invalid_rows_and_overwrites_only_its_dates(
    spark, frame, tmp_path
):
    def open_archive():
        return ExportArchive(spark, str(tmp_path), STATUSES)

    rows_with_errors = [
        {"id": 2},
        {"id": "x", "timestamp": "soon", "status": "sent"},
        {},
    ]
    open_archive().backfill(
        frame(
            "status_sheet",
            make_export_rows(FIRST, [{"id": 1}])
            + make_export_rows(SECOND, rows_with_errors),
        )
    )
    quarantined_df = (
        open_archive()
        .quarantined()
        .select("export_date", "id", "status", "bad_columns")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (SECOND, "x", "sent", ("id", "timestamp"))
    ]

    open_archive().backfill(
        frame("status_sheet", make_export_rows(SECOND, [{"id": 3}]))
    )
    assert collect_sorted_rows(open_archive().loaded().select("export_date", "id")) == [
        (FIRST, 1),
        (SECOND, 3),
    ]
    assert open_archive().loaded([FIRST]).count() == 1
    assert open_archive().quarantined().isEmpty()


def test_snapshot_reconstructs_each_export_and_stores_one_row_per_validity_interval(
    spark, frame, tmp_path
):
    exports = {
        FIRST: ["back", "stays", None],
        SECOND: ["stays", None],
        THIRD: ["back", "stays"],
    }
    for export_date in (FIRST, SECOND, FIRST, THIRD, THIRD):
        snapshot = Snapshot(spark, str(tmp_path))
        snapshot.record(
            frame("cell string", zip(exports[export_date] * 2)), export_date
        )
    assert {
        export_date: [
            cell for (cell,) in collect_sorted_rows(snapshot.as_of(export_date))
        ]
        for export_date in exports
    } == exports
    expected_intervals = [
        ("back", FIRST, SECOND),
        ("back", THIRD, None),
        ("stays", FIRST, None),
        (None, FIRST, THIRD),
    ]
    assert collect_sorted_rows(snapshot.table.read()) == expected_intervals
