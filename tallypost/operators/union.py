"""Union DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StringType, StructField

from tallypost.functions.arguments import ColumnLike, as_sql_expression, named
from tallypost.functions.text import to_canonical_string


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_aligned(
    inputs: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, DataType | str] | None = None,
    source_column: str | None = "source_table",
    where: ColumnLike | None = None,
) -> DataFrame:
    """Union named DataFrames by case-insensitive column name, filling missing columns with null.

    Each column takes its position and type from its first occurrence, unless ``column_types`` overrides
    the type. ``where`` filters each input before alignment, and ``source_column`` holds the input's name.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    included, excluded = (
        {name.lower() for name in names} for names in (include, exclude)
    )
    output_fields: dict[str, StructField] = {}
    for df in inputs.values():
        for field in df.schema:
            key = field.name.lower()
            if key not in excluded and (not included or key in included):
                output_fields.setdefault(key, field)
    if not output_fields:
        raise ValueError(f"no columns are left to stack from {list(inputs)}")
    if source_column and source_column.lower() in output_fields:
        raise ValueError(
            f"an input already has a column {source_column!r}; choose another source_column"
        )
    types = {key: field.dataType for key, field in output_fields.items()}
    types |= {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        fields = {field.name.lower(): field for field in df.schema}
        columns = [
            _cast_field(fields.get(key), types[key]).alias(field.name)
            for key, field in output_fields.items()
        ]
        source_label = [lit(source).alias(source_column)] if source_column else []
        return (df if where is None else df.filter(as_sql_expression(where))).select(
            *source_label, *columns
        )

    return union_all(align_schema(source, df) for source, df in inputs.items())


def _cast_field(field: StructField | None, data_type: DataType | str) -> Column:
    if field is None:
        return lit(None).cast(data_type)
    if data_type in (StringType(), "string"):
        return to_canonical_string(named(field.name), field.dataType)
    return named(field.name).cast(data_type)
