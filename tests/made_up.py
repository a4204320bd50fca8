"""Test data builders. All messages, addresses, links and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tallypost.sources.schemas import DECLARED_SCHEMAS

Row = dict[str, Any]

START = datetime(2025, 3, 3, 12, tzinfo=UTC)
EXPORT_DATES = (date(2025, 7, 8), date(2025, 7, 15), date(2025, 7, 22))
EDGE_CASE_STRINGS = (
    "NA",
    "null",
    " ",
    "  padded ",
    "tab\there",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\n",
    '"',
    '""',
    '"quoted" and, more',
    "back\\slash\\",
    "\\N",
    "#hash",
    "\N{NO-BREAK SPACE}",
    "é e\N{COMBINING ACUTE ACCENT} नमस्ते",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
)


def _build_schema(**column_types) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_DAY = DateType()
_DEGREES = DoubleType()
SCHEMAS = {
    **DECLARED_SCHEMAS,
    "subscriptions": _build_schema(
        subscription_id=_ID,
        masked_contact=_TEXT,
        programme=_TEXT,
        valid_from=_DAY,
        valid_to=_DAY,
    ),
    "link_visits": _build_schema(
        visit_id=_ID, message_id=_ID, masked_contact=_TEXT, visited_at=_TIME, url=_TEXT
    ),
    "location_shares": _build_schema(
        share_id=_ID,
        masked_contact=_TEXT,
        shared_at=_TIME,
        latitude=_DEGREES,
        longitude=_DEGREES,
    ),
    "postal_areas": _build_schema(
        pincode=_TEXT,
        geometry=_build_schema(
            type=_TEXT, coordinates=ArrayType(ArrayType(ArrayType(_DEGREES)))
        ),
    ),
    "receipt_tallies": _build_schema(
        tally_id=_ID, number_id=_ID, status=_TEXT, inserted_at=_TIME, receipt_count=_ID
    ),
}
# Tables that share another table's schema.
_EQUIVALENT_TABLES = {"grid_shares": "location_shares", "postal_zones": "postal_areas"}
SCHEMAS |= {
    name: SCHEMAS[source_table] for name, source_table in _EQUIVALENT_TABLES.items()
}


def at(seconds: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(days=days, seconds=seconds)


def make_uuid(number: int | None) -> str | None:
    return None if number is None else f"abcdef00-0000-4000-8000-{number:012x}"


def message(number: int | None, stored: datetime | None = START, /, **fields) -> Row:
    """Build a valid outbound message row, with ``fields`` overriding the defaults."""
    return {
        "id": number,
        "uuid": make_uuid(number),
        "direction": "outbound",
        "message_type": "text",
        "masked_from_addr": "n1",
        "masked_addressees": "c1",
        "content": f"body {number}",
        "rendered_content": f"body {number}",
        "external_timestamp": stored,
        "inserted_at": stored,
        "updated_at": stored,
        **fields,
    }


def make_receipt(
    message_id: int | None,
    status: str | None,
    event_time: datetime | None = START,
    /,
    **fields,
) -> Row:
    return {
        "status": status,
        "timestamp": event_time,
        "message_id": message_id,
        "message_uuid": make_uuid(message_id),
        "number_id": 1,
        "inserted_at": event_time,
        "updated_at": event_time,
        **fields,
    }


def make_export_rows(export_date: date, rows: Iterable[Row]) -> list[Row]:
    """Convert non-null values to strings and add the export date to each row."""
    string_rows = (
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    )
    return [{"export_date": export_date, **row} for row in string_rows]


def make_postal_area(pincode: str, *rings: Sequence[Sequence[float | None]]) -> Row:
    """Build a postal area row from rings of [longitude, latitude] points, closing each ring."""
    closed_rings = [[*ring, *ring[:1]] for ring in rings]
    return {
        "pincode": pincode,
        "geometry": {"type": "Polygon", "coordinates": closed_rings},
    }


def to_arrow_table(schema: StructType, rows: Iterable[Row | Sequence]) -> pa.Table:
    named_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(named_rows, to_arrow_schema(schema))


def write_tables(folder: Path, **tables: Iterable[Row]) -> Path:
    """Append a Parquet part file to each named input table in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(SCHEMAS[name], rows), table_dir / "_hidden")
        (table_dir / "_hidden").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return folder


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Row]]:
    """Generate low-cardinality rows for every input table so that ties, duplicates and edge cases are common.

    Each table is skewed, with one hot key holding about a third of the rows.
    """
    rng = random.Random(seed)

    def generate_rows(
        count: int, choices: Mapping[str, Sequence], *hot_keys: Row
    ) -> list[Row]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        rows = [{**row, **rng.choice([*hot_keys, {}, {}][:3])} for row in rows]
        return rows + rows[: count // 10]

    # Cover batch boundaries, a DST transition and month ends, with gaps on either side of each rule's threshold.
    days = [
        datetime(2025, month, day, tzinfo=UTC)
        for month, day in ((1, 31), (3, 9), (4, 1), (6, 1), (6, 30))
    ]
    offsets = (-0.000001, 0, 0.9, 1.1, 9.999999, 10, 20, 61, 3_600.000001, 86_400)
    timestamps = [None] * 3 + [
        day + timedelta(seconds=offset) for day in days for offset in offsets
    ]
    ids = [None] * 5 + [*range(120), -3, 2**40, 2**63 - 1]
    uuids = [None] * 5 + [make_uuid(number) for number in range(150)]
    addresses = [None, "", " ", "n1", "c1", "c2", "C1"]
    texts = [None, "", "hello", "hello", "x <MEDIA omitted>", *EDGE_CASE_STRINGS]
    statuses = [
        None,
        "",
        "Read",
        "expired",
        "failed",
        "deleted",
        *["sent", "delivered", "read"] * 3,
    ]
    common_choices = {
        "id": ids,
        "uuid": uuids,
        "inserted_at": timestamps,
        "updated_at": timestamps,
    }

    message_choices = {
        **common_choices,
        "message_type": [
            None,
            "template",
            "template",
            "text",
            "Quick-Reply",
            "quick reply",
            "İmage!",
        ],
        "direction": [
            None,
            "Inbound",
            "inbound",
            "inbound",
            "outbound",
            "outbound",
            "outbound",
        ],
        "external_id": [None] * 200 + ["", make_uuid(1), *map(str, range(100))],
        "is_deleted": [None, True, False],
        "last_status": statuses,
        **dict.fromkeys(
            ["masked_addressees", "masked_author", "masked_from_addr"], addresses
        ),
        **dict.fromkeys(["content", "rendered_content"], texts),
        **dict.fromkeys(["author_type", "source_type"], [None, "", "system"]),
        **dict.fromkeys(["external_timestamp", "last_status_timestamp"], timestamps),
    }
    broadcast_fields = {
        "masked_from_addr": "n1",
        "masked_addressees": "c1",
        "content": "hello",
        "direction": "outbound",
    }
    messages = generate_rows(
        300, message_choices, broadcast_fields, {"id": 7, "uuid": make_uuid(7)}
    )
    reply_fields = {
        "direction": "inbound",
        "masked_from_addr": "c1",
        "masked_addressees": "n1",
    }
    consent_events = enumerate(zip(days[1:], ["STOP", "Start", " stop "]), start=200)
    messages += [
        message(message_id, day, content=keyword, **reply_fields)
        for message_id, (day, keyword) in consent_events
    ]
    receipt_choices = {
        **common_choices,
        "status": statuses,
        "timestamp": [
            *timestamps,
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        ],
        "message_id": ids,
        "message_uuid": uuids,
        "number_id": [None, 1, 2, 3],
    }
    receipts = generate_rows(
        600, receipt_choices, {"message_id": 7, "message_uuid": make_uuid(7)}, {"id": 5}
    )
    for message_id in (300, 301, 302):
        messages.append(
            message(
                message_id,
                at(message_id),
                masked_from_addr="n-retired",
                masked_addressees="c-gone",
            )
        )
        receipts.append(make_receipt(message_id, "failed", number_id=9))

    def build_sheet_exports(rows: list[Row]) -> list[Row]:
        format_variants = [
            {
                "id": " +7 ",
                "uuid": make_uuid(7).upper(),
                "inserted_at": "2025-03-09t05:30:00.5+05:30",
            }
        ]
        corrupted = [
            {"id": "6.0E+09"},
            {"uuid": "abc", "inserted_at": "2025-02-30 00:00:00"},
            {"updated_at": " "},
        ]
        exports = (
            rows[:150] + [{}],
            rows[20:220] + corrupted,
            rows[40:] + format_variants + [{"id": ""}],
        )
        return [
            row
            for day, export in zip(EXPORT_DATES, exports)
            for row in make_export_rows(day, export)
        ]

    dates = [
        None,
        date(2024, 12, 1),
        date(9999, 12, 31),
        *(day.date() for day in days),
        date(2025, 7, 1),
    ]
    programmes = [
        None,
        "",
        "Newborn - Care",
        "newborn care",
        "2nd Trimester",
        " Café!",
        "İK",
    ]
    subscription_choices = {
        "masked_contact": addresses,
        "programme": programmes,
        "valid_from": dates,
        "valid_to": dates,
    }
    urls = [
        None,
        "",
        "no address",
        "a.example?utm_source=x",
        "https://a.example:8080/p/q?utm_campaign=one&utm_medium=#top",
        "HTTP://A.example/?xutm_campaign=two&utm_campaign=three",
        "android-app://app.example/https/b.example?next=http://c.example/utm_source=utm_source=",
        "a.example/two\nlines?utm_campaign=two#part",
    ]
    visits = generate_rows(
        90,
        {"message_id": ids, "masked_contact": addresses, "url": urls},
        {"message_id": 7},
    )
    visits = [{**visit, "visit_id": visit_id} for visit_id, visit in enumerate(visits)]
    location_choices = {
        "masked_contact": addresses,
        "shared_at": timestamps,
        "latitude": [
            None,
            float("nan"),
            -90.0,
            90.0,
            90.5,
            0.0,
            19.05,
            19.11,
            19.3,
            -19.11,
        ],
        "longitude": [
            None,
            float("inf"),
            -180.0,
            180.0,
            0.0,
            72.81,
            72.93,
            73.1,
            -107.19,
        ],
    }
    shares = generate_rows(
        150,
        location_choices,
        {"masked_contact": "c1", "latitude": 19.05, "longitude": 72.81},
    )
    square = [[72.8, 19.0], [73.0, 19.0], [73.0, 19.2], [72.8, 19.2]]
    tables = {
        "messages": messages,
        "statuses": receipts,
        "message_sheet": build_sheet_exports(messages),
        "status_sheet": build_sheet_exports(receipts),
        "subscriptions": generate_rows(
            120,
            {"subscription_id": range(30), **subscription_choices},
            {"subscription_id": 7},
        ),
        "link_visits": visits + visits[:9],
        "location_shares": [
            {**share, "share_id": share_id} for share_id, share in enumerate(shares)
        ],
        "postal_areas": [
            make_postal_area("200", square),
            make_postal_area(
                "100",
                square,
                [[72.9, 19.1], [72.95, 19.1], [72.95, 19.15], [72.9, 19.15]],
            ),
            make_postal_area("300", [[179.0, -1.0], [179.5, -1.0], [179.5, 1.5]]),
            make_postal_area("400", [[72.0, None], [73.0, 19.0], [73.0, 20.0]]),
            make_postal_area("500", []),
            {"pincode": "600"},
        ],
    }
    return tables | {
        name: tables[source_table] for name, source_table in _EQUIVALENT_TABLES.items()
    }
