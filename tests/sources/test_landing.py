"""Tests for landing and reading exports as dated TSV files."""

import csv
from pathlib import Path

import pytest

from tallypost.sources.delimited import read_delimited, read_seed
from tallypost.sources.landing import LandingZone, ExportNotFoundError
from tallypost.sources.schemas import STATUSES
from tests.comparing import collect_sorted_rows
from tests.made_up import EDGE_CASE_STRINGS, EXPORT_DATES, make_export_rows

FIRST, SECOND, THIRD = EXPORT_DATES


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path))


@pytest.fixture
def land(frame, zone):
    return lambda export_date, *rows: zone.land(
        STATUSES, frame("status_sheet", make_export_rows(export_date, rows))
    )


def read_landed_ids(zone):
    return collect_sorted_rows(
        zone.read(STATUSES, zone.exports(STATUSES)).select("export_date", "id")
    )


def test_special_characters_round_trip_through_spark_and_csv_reader(zone, land):
    texts = [
        *EDGE_CASE_STRINGS,
        "\r",
        "\n",
        "nul\0char",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "long " * 50_000,
    ]
    rows = [dict.fromkeys(STATUSES.columns, text) for text in texts]
    (export,) = land(FIRST, *rows, {}, {"id": ""})
    expected = sorted(tuple(row.values()) for row in rows)
    assert (
        collect_sorted_rows(zone.read(STATUSES, [export]).select(*STATUSES.columns))
        == expected
    )

    csv.field_size_limit(10**6)
    csv_rows = []
    for path in Path(export.path).glob("*.tsv"):
        with path.open(newline="", encoding="utf-8") as tsv_file:
            header, *records = csv.reader(tsv_file, delimiter="\t")
        assert header == list(STATUSES.columns)
        csv_rows += map(tuple, records)
    assert sorted(csv_rows) == expected


def test_landing_same_date_overwrites_only_that_date(zone, land):
    land(FIRST, {"id": 1})
    land(SECOND, {"id": 2})
    land(FIRST, {"id": 3})
    assert read_landed_ids(zone) == [(FIRST, "3"), (SECOND, "2")]
    assert zone.newest(STATUSES).name == "statuses_20250715"


def test_blank_rows_produce_header_only_export(zone, land):
    land(FIRST, {})
    assert zone.newest(STATUSES).export_date == FIRST
    assert read_landed_ids(zone) == []


def test_incomplete_export_is_ignored(zone, tmp_path):
    (tmp_path / "statuses_20250722" / "r0001").mkdir(parents=True)
    with pytest.raises(ExportNotFoundError):
        zone.newest(STATUSES)


def test_reads_single_file_export_from_external_tool(zone, tmp_path):
    lines = ["\t".join(STATUSES.columns), "9" + "\t" * 8, "\t" * 8]
    (tmp_path / "statuses_20250722.tsv").write_text("\n".join(lines))
    assert read_landed_ids(zone) == [(THIRD, "9")]


def test_seed_columns_default_to_string_unless_type_is_declared(spark, tmp_path):
    seed_path = tmp_path / "areas.csv"
    seed_path.write_text('pincode,name,clinics\n007,NA,3\n,,\n008,"North, ""old""",\n')
    assert collect_sorted_rows(read_delimited(spark, str(seed_path))) == [
        ("007", "NA", "3"),
        ("008", 'North, "old"', None),
    ]
    assert collect_sorted_rows(read_seed(spark, str(seed_path), {"clinics": "int"}))[
        0
    ] == ("007", "NA", 3)
