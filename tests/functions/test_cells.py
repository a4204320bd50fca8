"""Tests for the strict sheet cell parsers. The malformed values are synthetic."""

from datetime import UTC, datetime

import pytest

from tallypost.functions.cells import (
    parse_boolean,
    parse_integer,
    parse_timestamp,
    parse_uuid,
)
from tests.made_up import make_uuid


@pytest.fixture(params=["UTC", "America/St_Johns"])
def any_session_zone(spark, request):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_parse_integer_accepts_only_sign_and_digits_within_64_bits(evaluate):
    valid_cases = {"7": 7, " +007 ": 7, "-9223372036854775808": -(2**63)}
    invalid_cells = [
        None,
        " ",
        "6.0E+09",
        "7.0",
        "7L",
        "1 2",
        "7\n",
        "\t7",
        "٧",
        "9223372036854775808",
        "#REF!",
    ]
    assert evaluate(parse_integer("cell"), "cell string", valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate(parse_integer("cell"), "cell string", invalid_cells)) == {None}


def test_parse_boolean_accepts_four_literals_per_value(evaluate):
    cells = [
        "TRUE",
        " t",
        "Yes",
        "1",
        "false",
        "F ",
        "NO",
        "0",
        "y",
        "on",
        "truth",
        None,
    ]
    assert (
        evaluate(parse_boolean("cell"), "cell string", cells)
        == [True] * 4 + [False] * 4 + [None] * 4
    )


def test_parse_uuid_normalizes_to_lowercase(evaluate):
    uuid = make_uuid(255)
    cells = [
        f" {uuid.upper()} ",
        uuid[:-1],
        uuid.replace("-", ""),
        f"{{{uuid}}}",
        uuid.replace("a", "g"),
    ]
    assert evaluate(parse_uuid("cell"), "cell string", cells) == [
        uuid,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.usefixtures("any_session_zone")
def test_equivalent_timestamp_formats_parse_to_same_instant(evaluate):
    cells = [
        "2025-03-09 02:30:00",
        " 2025-03-09t02:30:00.000z ",
        "2025-03-09T02:30:00+00",
        "2025-03-09 08:00:00.000000+05:30",
        "2025-03-08 21:30:00-05",
    ]
    assert set(evaluate(parse_timestamp("cell"), "cell string", cells)) == {
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    }


@pytest.mark.usefixtures("any_session_zone")
def test_parse_timestamp_rejects_values_a_cast_might_accept(evaluate):
    cells = [
        "2025",
        "2025-03-09",
        "2025-3-9 02:30:00",
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-03-09 02:30:00.1234567",
        "2025-03-09 02:30:00 UTC",
        "2025-03-09 02:30:00+0530",
        "now",
    ]
    assert set(evaluate(parse_timestamp("cell"), "cell string", cells)) == {None}
