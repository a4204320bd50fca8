"""Tests for running a suite of data quality checks."""

import pytest

from tallypost.quality.suite import Check, run_suite
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.stored import StoredTable
from tests.comparing import collect_sorted_rows
from tests.made_up import at, message, write_tables


@pytest.mark.parametrize(
    ("settings", "outcomes"),
    [
        ({}, ["pass", "fail", "fail"]),
        ({"severity": "warn"}, ["pass", "warn", "warn"]),
        ({"error_if": "> 10"}, ["pass", "warn", "fail"]),
        ({"error_if": "<1", "warn_if": "< 0"}, ["fail", "pass", "pass"]),
    ],
)
def test_thresholds_and_severity_determine_outcome(settings, outcomes):
    check = Check("name", "messages", "not_null", **settings)
    assert [check.outcome(failures) for failures in (0, 10, 11)] == outcomes


@pytest.mark.parametrize(
    "fault",
    [{"name": "../up"}, {"rule": "nice"}, {"severity": "fatal"}, {"error_if": "many"}],
)
def test_invalid_check_config_raises_on_construction(fault):
    with pytest.raises(ValueError):
        Check(**{"name": "name", "table": "messages", "rule": "not_null", **fault})


def test_suite_continues_after_failures_and_errors_and_persists_results(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        messages=[message(1), message(2, content=None), message(3, content=None)],
    )
    checks = [
        Check(
            "has_body", "messages", "not_null", {"column": "content"}, where="id > 2"
        ),
        Check("misspelt", "messages", "not_null", {"column": "no_such_column"}),
        Check("has_id", "messages", "not_null", {"column": "id"}),
        Check("no_table", "statuses", "unique", {"column": "id"}),
        Check(
            "fresh",
            "messages",
            "recency",
            {"column": "inserted_at", "part": "day", "interval": 1},
            severity="warn",
        ),
        Check(
            "own_rule",
            "messages",
            lambda df, limit: df.filter(df.id > limit),
            {"limit": 1},
            score="sum(id)",
        ),
    ]
    suite = run_suite(
        SourceRegistry.at(spark, str(input_dir)),
        checks,
        str(tmp_path / "out"),
        at(days=2),
    )

    summary = StoredTable(spark, str(tmp_path / "out" / "summary"))
    assert collect_sorted_rows(summary.read()) == [
        ("fresh", 1, "warn"),
        ("has_body", 1, "fail"),
        ("has_id", 0, "pass"),
        ("misspelt", None, "error"),
        ("no_table", None, "error"),
        ("own_rule", 5, "fail"),
    ]
    assert suite.verdict == summary.notes["verdict"] == "error"
    assert collect_sorted_rows(suite.results[0].failing_rows.select("id")) == [(3,)]
