"""Helpers for comparing a DataFrame with a DuckDB result or another DataFrame."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    actual_rows = Counter(_iter_normalized_rows(actual_table))
    expected_rows = Counter(_iter_normalized_rows(expected_table))
    extra = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra, {len(missing)} missing: {extra[:3]} / {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last, timezone-aware timestamps in UTC and lists as tuples."""
    return sorted(
        _iter_normalized_rows(
            table.toArrow() if isinstance(table, DataFrame) else table
        ),
        key=_row_sort_key,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _iter_normalized_rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return str(data_type)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, list | dict):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple) -> tuple:
    """Build a nulls-last sort key. Floats only break ties, so rounding differences do not reorder rows."""

    def value_sort_key(value: Any) -> tuple:
        if isinstance(value, tuple):
            return (1, tuple(map(value_sort_key, value)))
        return (3,) if value is None else (2 if isinstance(value, str) else 0, value)

    return tuple(
        value_sort_key(0 if isinstance(value, float) else value) for value in row
    ), tuple(map(value_sort_key, row))


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
