"""Readers and CSV options for lossless round trips of delimited text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallypost.functions.arguments import named

# Use a header row, escape quotes by doubling them, preserve whitespace, and treat only empty cells as null.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TSV_DIALECT = {**CSV_DIALECT, "sep": "\t"}
# Allow multiline cells, and fail if the header does not match the declared schema.
READ_OPTIONS = {"multiLine": "true", "enforceSchema": "false"}


def read_delimited(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read delimited files with a header into string columns, dropping all-null rows.

    Multiline files are not splittable, so each is read by one task. Split large exports into many files.
    """
    return (
        spark.read.options(
            **CSV_DIALECT, **READ_OPTIONS, sep=separator, mode="FAILFAST"
        )
        .csv(path)
        .dropna("all")
    )


def read_seed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    separator: str = ",",
) -> DataFrame:
    """Read a manually maintained lookup file, casting the listed columns and leaving the rest as strings."""
    raw_df = read_delimited(spark, path, separator)
    return raw_df.withColumns(
        {name: named(name).cast(data_type) for name, data_type in column_types.items()}
    )
