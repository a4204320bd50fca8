"""Clean, validate and parse the string cells of a sheet export into typed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, forall, inline, lit, struct

from tallypost.functions.arguments import all_of
from tallypost.functions.text import is_null_or_empty, matching_labels
from tallypost.operators.columns import columns_except, nullify_empty_text
from tallypost.sources.schemas import EXPORT_DATE, Sheet

RAW = "raw"
BAD_COLUMNS = "bad_columns"
# Corrupt record column for lines with the wrong number of cells. Also the error label in ``bad_columns``.
MALFORMED = "_malformed_line"


def export_dates(exports: DataFrame) -> list[date]:
    """Return the distinct export dates, oldest first. Safe to collect, as there is at most one per day."""
    return sorted(row[0] for row in exports.select(EXPORT_DATE).distinct().collect())


def filter_by_export_date(exports: DataFrame, export_date: date | None) -> DataFrame:
    """Return the rows for ``export_date``, or no rows if it is ``None``."""
    return exports.filter(col(EXPORT_DATE) == lit(export_date))


def is_blank_row(sheet: Sheet) -> Column:
    """Return a predicate matching rows in which every cell is null or empty."""
    return all_of(is_null_or_empty(name) for name in sheet.columns)


def clean_cells(exports: DataFrame, sheet: Sheet) -> DataFrame:
    """Drop blank rows and convert empty strings to null."""
    return nullify_empty_text(exports.filter(~is_blank_row(sheet)))


def parse_cells(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse cleaned cells. ``bad_columns`` lists each row's invalid columns, and ``raw`` keeps the original values.

    Columns that the sheet does not declare, such as the export date, pass through.
    """
    raw_columns = [name for name in [*sheet.columns, MALFORMED] if name in df.columns]
    parsed_df = df.select(
        *columns_except(df, raw_columns),
        *(
            cell_type.parse(col(name)).alias(name) if cell_type.parse else name
            for name, cell_type in sheet.columns.items()
        ),
        struct(*raw_columns).alias(RAW),
    )
    error_conditions = {
        name: col(RAW)[name].isNotNull() & col(name).isNull()
        for name in sheet.typed_columns
    }
    if MALFORMED in raw_columns:
        error_conditions[MALFORMED] = col(RAW)[MALFORMED].isNotNull()
    return parsed_df.withColumn(BAD_COLUMNS, matching_labels(error_conditions))


def validate_cells(exports: DataFrame, sheet: Sheet) -> DataFrame:
    """Count null and invalid cells per export and typed column, and flag whether each export is ``loadable``."""
    is_non_blank = ~is_blank_row(sheet)
    counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(is_non_blank & is_null_or_empty(name)).alias("null_cells"),
            count_if(
                ~is_null_or_empty(name) & sheet.columns[name].parse(col(name)).isNull()
            ).alias("invalid_cells"),
        )
        for name in sheet.typed_columns
    ]
    is_loadable = forall("columns", lambda column: column["invalid_cells"] == 0)
    return (
        exports.groupBy(EXPORT_DATE)
        .agg(array(*counts).alias("columns"))
        .select(
            lit(sheet.source).alias("sheet"),
            EXPORT_DATE,
            inline("columns"),
            is_loadable.alias("loadable"),
        )
    )
