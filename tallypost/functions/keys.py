"""Surrogate keys, sort keys, checksums and hashes that avoid shuffling long strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tallypost.functions.arguments import ColumnLike, as_column

# Null placeholder and field separator used in the hash input. Persisted keys depend on both.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
FIELD_SEPARATOR = "-"


def surrogate_key(columns: Sequence[ColumnLike], null_as_empty: bool = False) -> Column:
    """Return the hex MD5 of the columns, cast to strings and joined with hyphens. Never null.

    ``null_as_empty`` enables the legacy mode, in which nulls and empty strings produce the same key.
    Convert timestamps and floats with :func:`tallypost.functions.text.to_canonical_string` first.
    """
    if isinstance(columns, str) or not columns:
        raise ValueError("surrogate_key takes a list of at least one column")
    placeholder = lit("" if null_as_empty else NULL_PLACEHOLDER)
    fields = [
        coalesce(as_column(column).cast("string"), placeholder) for column in columns
    ]
    return md5(concat_ws(FIELD_SEPARATOR, *fields))


def digest(text: ColumnLike) -> Column:
    """Return a collision-resistant 32-byte SHA-256 digest of the full string, or null for null input."""
    return unhex(sha2(text, 256))


def row_digest(columns: Sequence[Column]) -> Column:
    """Return a :func:`digest` of string columns that distinguishes null from empty and preserves field boundaries."""
    lengths = [coalesce(octet_length(column), lit(-1)) for column in columns]
    return digest(concat_ws(":", *lengths, *columns))


def rows_checksum(columns: Sequence[ColumnLike]) -> Column:
    """Aggregate rows into an order-independent checksum that detects changed values and duplicate rows."""
    return F.sum(xxhash64(sort_key(columns)).cast("decimal(28, 0)"))


def sort_key(columns: Sequence[ColumnLike]) -> Column:
    """Build a struct that sorts by the given columns in ascending order, nulls last.

    Columns passed by name are accessible as struct fields of the same name.
    """
    fields = []
    for index, column in enumerate(columns):
        name = column if isinstance(column, str) else f"value_{index}"
        fields += [
            as_column(column).isNull().alias(f"{name}_is_null"),
            as_column(column).alias(name),
        ]
    return struct(*fields)
