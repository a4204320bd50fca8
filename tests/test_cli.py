"""End-to-end CLI tests, from argument parsing to exit code."""

import json
from datetime import UTC, datetime

import pytest

from tallypost.cli import main
from tallypost.queries import queries_by_name, reports
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    EXPORT_DATES,
    make_export_rows,
    message,
    make_receipt,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        queries_by_name()
    )


def test_reports_read_history_written_by_refresh(spark, tmp_path):
    write_tables(
        tmp_path,
        message_sheet=make_export_rows(EXPORT_DATES[0], [message(1), message(2)]),
        status_sheet=make_export_rows(EXPORT_DATES[0], [make_receipt(1, "read")]),
    )
    refresh_args = ["refresh", f"--input={tmp_path}", f"--output={tmp_path}/warehouse"]
    assert main([*refresh_args, "--export-date=2025-07-09"]) == 1
    assert main(refresh_args) == 0

    sources_path = f"{tmp_path}/warehouse/sources.json"
    assert (
        main(
            [
                "query",
                "read_fraction",
                f"--input={sources_path}",
                f"--save={tmp_path}/report",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/report").first().read_fraction == 0.5
    assert all(
        "/message_history/" in path
        for path in reports.read_fraction(spark, sources_path).inputFiles()
    )


def test_run_time_defaults_to_now(spark, odd_tables, tmp_path):
    start_time = datetime.now(UTC)
    main(["query", "audit_log_full", f"--input={odd_tables}", f"--save={tmp_path}/log"])
    ((run_time,),) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/log").select("execution_at").distinct()
    )
    assert start_time <= run_time <= datetime.now(UTC)


@pytest.mark.parametrize(
    ("severity", "status", "verdict"), [("warn", 0, "warn"), ("error", 1, "fail")]
)
def test_check_exits_nonzero_only_for_error_severity(
    odd_tables, tmp_path, capsys, severity, status, verdict
):
    check = {
        "name": "has_id",
        "table": "messages",
        "rule": "not_null",
        "arguments": {"column": "id"},
    }
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(json.dumps([{**check, "severity": severity}]))
    assert (
        main(
            [
                "check",
                f"--input={odd_tables}",
                f"--output={tmp_path}",
                f"--checks={checks_path}",
            ]
        )
        == status
    )
    assert capsys.readouterr().out.endswith(f"verdict: {verdict}\n")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "nothing"], "no query"),
        (["query", "read_fraction", "--start=2025-01-01"], "takes no --start"),
        (["refresh", "--output=unused", "--resume"], "--run-time"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([*arguments, "--input=unused"])
