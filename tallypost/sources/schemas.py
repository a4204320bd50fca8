"""Declared schemas for the message and status sheets and the tables loaded from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallypost.functions.cells import (
    parse_boolean,
    parse_integer,
    parse_timestamp,
    parse_uuid,
)

EXPORT_DATE = "export_date"


@dataclass(frozen=True)
class CellType:
    """A column's target data type and cell parser. Plain text columns have no parser."""

    data_type: DataType
    parse: Callable[[Column], Column] | None = None


TEXT = CellType(StringType())
INTEGER = CellType(LongType(), parse_integer)
BOOLEAN = CellType(BooleanType(), parse_boolean)
UUID = CellType(StringType(), parse_uuid)
TIMESTAMP = CellType(TimestampType(), parse_timestamp)


@dataclass(frozen=True)
class SchemaMismatch:
    """A file's sorted ``missing`` and ``extra`` columns relative to the declared schema. Falsy if both are empty."""

    missing: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra)


@dataclass(frozen=True)
class Sheet:
    """A sheet that is periodically exported as a full snapshot.

    ``source`` names the raw exports. ``table`` names both the landed files and the loaded table.
    ``message_key`` is the column containing each row's message UUID.
    """

    source: str
    table: str
    message_key: str
    columns: Mapping[str, CellType]

    @property
    def typed_columns(self) -> list[str]:
        """The columns that have a parser and can therefore fail validation."""
        return [name for name, cell_type in self.columns.items() if cell_type.parse]

    def misfit(self, columns: Iterable[str]) -> SchemaMismatch:
        """Compare ``columns`` with the declared schema, ignoring case and the export date column."""
        actual_columns = {
            name.lower(): name for name in columns if name.lower() != EXPORT_DATE
        }
        extra = (
            actual_columns[name] for name in actual_columns.keys() - self.columns.keys()
        )
        return SchemaMismatch(
            tuple(sorted(self.columns.keys() - actual_columns.keys())),
            tuple(sorted(extra)),
        )

    @property
    def cell_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def export_schema(self) -> StructType:
        return StructType([StructField(EXPORT_DATE, DateType()), *self.cell_schema])

    @property
    def table_schema(self) -> StructType:
        return StructType(
            [
                StructField(name, cell_type.data_type)
                for name, cell_type in self.columns.items()
            ]
        )


# Each sheet's columns are listed in the provider's export order.
MESSAGES = Sheet(
    source="message_sheet",
    table="messages",
    message_key="uuid",
    columns={
        "id": INTEGER,
        "message_type": TEXT,
        "masked_addressees": TEXT,
        "masked_author": TEXT,
        "content": TEXT,
        "author_type": TEXT,
        "direction": TEXT,
        "external_id": TEXT,
        "external_timestamp": TIMESTAMP,
        "masked_from_addr": TEXT,
        "is_deleted": BOOLEAN,
        "last_status": TEXT,
        "last_status_timestamp": TIMESTAMP,
        "rendered_content": TEXT,
        "source_type": TEXT,
        "uuid": UUID,
        "inserted_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
STATUSES = Sheet(
    source="status_sheet",
    table="statuses",
    message_key="message_uuid",
    columns={
        "id": INTEGER,
        "status": TEXT,
        "timestamp": TIMESTAMP,
        "uuid": UUID,
        "message_uuid": UUID,
        "message_id": INTEGER,
        "number_id": INTEGER,
        "inserted_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
SHEETS = (MESSAGES, STATUSES)

DECLARED_SCHEMAS = {
    **{sheet.table: sheet.table_schema for sheet in SHEETS},
    **{sheet.source: sheet.export_schema for sheet in SHEETS},
}

# Receipt statuses documented by the provider.
KNOWN_STATUSES = ("sent", "delivered", "read", "failed", "deleted")
