"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    posexplode,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from tallypost.functions.arguments import named
from tallypost.functions.numbers import safe_divide
from tallypost.operators.series import literal_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts.

    String columns also get ``empty_count`` (empty or only spaces) and ``max_length``. All columns
    share a single scan and one large shuffle of their distinct values.
    """
    unpivoted = df.select(
        posexplode(array(*map(_comparable_text, df.schema))).alias("position", "value")
    )
    value, row_count = col("value"), col("count")
    stats = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(trim(value) == "", row_count)).alias("empty_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    metadata = [
        (index, field.name, isinstance(field.dataType, StringType))
        for index, field in enumerate(df.schema)
    ]
    columns = literal_dataframe(
        df.sparkSession, metadata, "position int, column_name string, is_text boolean"
    )
    is_text = col("is_text")
    return (
        columns.join(stats, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "empty_count"])
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            safe_divide(col("row_count") - col("null_count"), "row_count").alias(
                "not_null_proportion"
            ),
            when(is_text, col("empty_count")).alias("empty_count"),
            when(is_text, col("max_length")).alias("max_length"),
        )
    )


def _comparable_text(field: StructField) -> Column:
    """Cast to string, preserving equality. Timestamps use epoch microseconds, as DST makes local times ambiguous."""
    column = named(field.name)
    return (
        unix_micros(column) if isinstance(field.dataType, TimestampType) else column
    ).cast("string")
