"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tallypost.operators.skew import MIN_HOT_ROWS_SETTING
from tallypost.session import build_session
from tallypost.sources.stored import StoredTable
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose timezone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = build_session("tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    """Return a directory containing an empty version of every table."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(made_up.SCHEMAS, ())
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples or dicts, given a DDL schema or input table name."""

    def create_dataframe(schema_spec: str, rows):
        schema = made_up.SCHEMAS.get(schema_spec) or StructType.fromDDL(schema_spec)
        return spark.createDataFrame(made_up.to_arrow_table(schema, rows), schema)

    return create_dataframe


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a function that evaluates an expression on each row, in order. Single-column rows may be bare values."""

    def evaluate_expression(expression, schema_spec: str, rows):
        df = frame(
            schema_spec, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate_expression


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "20")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that fails a table's next publish, simulating a job killed after writing its rows."""

    def inject_failure(table_name: str) -> None:
        original_publish = StoredTable.publish
        pending_failures = [table_name]

        def publish_or_fail(table, *args, **kwargs):
            if pending_failures and table.path.endswith(f"/{table_name}"):
                raise InterruptedError(
                    f"stopped before publishing {pending_failures.pop()}"
                )
            original_publish(table, *args, **kwargs)

        monkeypatch.setattr(StoredTable, "publish", publish_or_fail)

    return inject_failure
