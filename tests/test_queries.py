"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallypost.operators.skew import MIN_HOT_ROWS_SETTING
from tallypost.queries import estimates, half_year, queries_by_name
from tests.comparing import assert_tables_equal, run_sql
from tests.made_up import EXPORT_DATES, make_export_rows, write_tables

QUERIES = queries_by_name()
ESTIMATE_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
]
SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if name not in ESTIMATE_QUERIES
}
# Empty input has no export to load and no upper bound for the number series.
EMPTY_INPUT_ERRORS = {
    "load_messages": LookupError,
    "load_statuses": LookupError,
    "number_series": ValueError,
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_tables, empty_tables, tmp_path_factory):
    # The corrupted cell is synthetic test data.
    sheet_rows = make_export_rows(EXPORT_DATES[0], [{"id": 1}]) + make_export_rows(
        EXPORT_DATES[1], [{"id": 1}, {"id": "#REF!"}]
    )
    rejected_folder = write_tables(
        tmp_path_factory.mktemp("refused"),
        message_sheet=sheet_rows,
        status_sheet=sheet_rows,
    )
    return {
        "sample": data_dir / "sf0.001",
        "odd": odd_tables,
        "empty": empty_tables,
        "refused": rejected_folder,
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected tests' queries concurrently, treating frequent keys in the edge-case tables as hot keys."""
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_HOT_ROWS_SETTING, "20")
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, tables):
        query = getattr(half_year, name, QUERIES[name])
        return query(
            skew_session if tables == "odd" else spark, str(folders[tables])
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(runs, folders, name, tables):
    if tables == "empty" and name in EMPTY_INPUT_ERRORS:
        assert isinstance(runs[name, tables].exception(), EMPTY_INPUT_ERRORS[name])
    else:
        assert_tables_equal(
            runs[name, tables].result(), run_sql(SQL_STATEMENTS[name], folders[tables])
        )


@pytest.mark.parametrize("name", ["load_messages", "load_statuses", "daily_refresh"])
@pytest.mark.parametrize("tables", ["refused"])
def test_rejected_export_returns_no_rows_instead_of_older_export(runs, name, tables):
    assert runs[name, tables].result().num_rows == 0


@pytest.mark.parametrize("name", ESTIMATE_QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_estimates_are_empty_or_zero_for_empty_input(runs, name, tables):
    rows = runs[name, tables].result().to_pylist()
    assert not any(
        value for row in rows for column, value in row.items() if column != "date_day"
    )
