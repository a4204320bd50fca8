"""Column value lookups for sources that may not exist yet, such as on a project's first run."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from tallypost.functions.arguments import ColumnLike
from tallypost.operators.lookups import column_values, top_values
from tallypost.operators.series import literal_dataframe
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.stored import TableNotFoundError


def get_source_values(
    sources: SourceRegistry,
    name: str,
    column: ColumnLike,
    default: Sequence[Any] | None = None,
    **options: Any,
) -> list[Any]:
    """Return :func:`column_values` for a source, or ``default`` if it is missing or has no values.

    Raises :class:`TableNotFoundError` if the source is missing and no default is given.
    """
    try:
        return column_values(sources.read(name), column, **options) or list(
            default or ()
        )
    except TableNotFoundError:
        if default is None:
            raise
        return list(default)


def get_top_source_values(
    sources: SourceRegistry,
    name: str,
    column: ColumnLike,
    limit: int,
    where: ColumnLike | None = None,
    default: Sequence[str] | None = None,
) -> DataFrame:
    """Return :func:`top_values` for a string column, or ``default`` with zero counts if the source is missing."""
    try:
        return top_values(sources.read(name), column, limit, where)
    except TableNotFoundError:
        if default is None:
            raise
    default_rows = [
        (position, value, 0) for position, value in enumerate(default[:limit], start=1)
    ]
    return literal_dataframe(
        sources.spark, default_rows, "position int, value string, row_count long"
    )
