"""Shared SQL subqueries. All target DuckDB with the time zone set to UTC."""

from __future__ import annotations

from tallypost.functions.keys import NULL_PLACEHOLDER
from tallypost.sources.schemas import BOOLEAN, INTEGER, MESSAGES, TEXT, UUID, Sheet

RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
CALENDAR = "(SELECT range::DATE AS date_day FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY))"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?"
_UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def latest(messages: str = "messages") -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS FIRST"
        for name in ["inserted_at", "updated_at", *MESSAGES.columns]
    )
    return f"(SELECT * FROM {messages} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"


def receipt_times(statuses: str = "statuses") -> str:
    return f"""(
        SELECT message_id,
               max(timestamp) FILTER (status = 'sent') AS sent_at,
               max(timestamp) FILTER (status = 'delivered') AS delivered_at,
               max(timestamp) FILTER (status = 'read') AS read_at,
               max(timestamp) FILTER (status = 'failed') AS failed_at,
               bool_or(status = 'deleted') AS deleted
        FROM {statuses} WHERE message_id IS NOT NULL GROUP BY message_id)"""


def micros(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def whole_seconds(start: str, end: str) -> str:
    truncated = (f"date_trunc('second', {timestamp})" for timestamp in (start, end))
    return f"({micros(*truncated)} // 1000000)"


def format_seconds(duration_micros: str) -> str:
    return (
        f"printf('%d.%06d', {duration_micros} // 1000000, {duration_micros} % 1000000)"
    )


def history(messages: str = "messages", statuses: str = "statuses") -> str:
    return f"""(
        SELECT uuid, id AS original_id, content, rendered_content, message_type, direction, masked_addressees,
               masked_from_addr AS masked_sender, inserted_at AS message_created_at,
               sent_at, delivered_at, read_at, failed_at,
               {whole_seconds("sent_at", "read_at")}::DOUBLE AS seconds_to_read,
               coalesce(deleted, false)::INT AS has_delete_log
        FROM {latest(messages)} LEFT JOIN {receipt_times(statuses)} ON message_id = id)"""


def gaps(messages: str = "messages") -> str:
    return f"""(
        SELECT *, epoch_us(inserted_at) - lag(epoch_us(inserted_at)) OVER identical AS gap_micros
        FROM {messages} WHERE content IS NOT NULL AND inserted_at IS NOT NULL
        WINDOW identical AS (PARTITION BY masked_from_addr, content, direction ORDER BY inserted_at, id, uuid))"""


def duplicates(messages: str = "messages") -> str:
    return f"""(
        SELECT id AS message_id, uuid AS related_uuid, inserted_at, gap_micros,
               format('Identical message found within {{}} seconds', {format_seconds("gap_micros")}) AS issue_details
        FROM {gaps(messages)} WHERE gap_micros < 10000000)"""


def order_violations(history_table: str) -> str:
    seconds_before_sent = format_seconds(micros("happened_at", "sent_at"))
    return f"""(
        SELECT original_id, rule, uuid AS related_uuid,
               format('Message {{}} {{}}s before it was sent', rule, {seconds_before_sent}) AS issue_details
        FROM (SELECT *, unnest(['read', 'delivered']) AS rule, unnest([read_at, delivered_at]) AS happened_at
              FROM {history_table})
        WHERE happened_at < sent_at)"""


def routing_violations(history_table: str) -> str:
    return f"""(
        SELECT original_id, check_name, uuid AS related_uuid, format(wording, fault) AS issue_details
        FROM (SELECT *, unnest(['Missing Data', 'Invalid Data']) AS check_name,
                     unnest(['missing', 'with empty']) AS fault,
                     if(direction = 'inbound', masked_sender, masked_addressees) AS address,
                     if(direction = 'inbound', 'Inbound message {{}} sender', 'Outbound message {{}} addressee')
                         AS wording
              FROM {history_table} WHERE direction IN ('inbound', 'outbound'))
        WHERE address = '' OR (address IS NULL AND fault = 'missing'))"""


def audit_findings(messages: str, statuses: str, run_time: str) -> str:
    """Return a subquery for all audit findings in the given tables, stamped with ``run_time``."""
    return f"""(
        WITH audited AS MATERIALIZED {history(messages, statuses)}
        SELECT *, {run_time} AS execution_at FROM (
            SELECT related_uuid, 'Duplicate Record' AS check_name, issue_details FROM {duplicates(messages)}
            UNION ALL SELECT related_uuid, 'Logical Error', issue_details FROM {order_violations("audited")}
            UNION ALL SELECT related_uuid, check_name, issue_details FROM {routing_violations("audited")}))"""


def audit_log(*run_findings: str) -> str:
    """Return a subquery that combines the :func:`audit_findings` of several runs into a deduplicated audit log."""
    return f"""(
        SELECT md5(coalesce(related_uuid, '{NULL_PLACEHOLDER}') || '-' || check_name) AS audit_id,
               execution_at, related_uuid, check_name,
               if(check_name = 'Logical Error', 'Critical', 'High') AS severity, issue_details
        FROM ({" UNION ALL ".join(run_findings)})
        QUALIFY row_number() OVER (PARTITION BY related_uuid, check_name ORDER BY execution_at, issue_details) = 1)"""


def cleaned_rows(sheet: Sheet) -> str:
    """Return a subquery that drops a sheet's empty rows and converts empty strings to null."""
    select_list = ", ".join(f"nullif({name}, '') AS {name}" for name in sheet.columns)
    return f"(SELECT export_date, {select_list} FROM {sheet.source} WHERE concat({', '.join(sheet.columns)}) <> '')"


def cast_cell(sheet: Sheet, name: str) -> str:
    """Return an expression that casts a cell to its column type, yielding null for invalid values."""
    cell_type = sheet.columns[name]
    text = f"lower(trim(cells.{name}, ' '))"
    if cell_type is TEXT:
        return f"cells.{name}"
    if cell_type is INTEGER:
        return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS BIGINT), NULL)"
    if cell_type is BOOLEAN:
        return f"if(regexp_full_match({text}, 'true|t|yes|1|false|f|no|0'), {text} IN ('true', 't', 'yes', '1'), NULL)"
    if cell_type is UUID:
        return f"if(regexp_full_match({text}, '{_UUID_PATTERN}'), {text}, NULL)"
    return f"if(regexp_full_match(upper({text}), '{_TIMESTAMP_PATTERN}'), TRY_CAST(upper({text}) AS TIMESTAMPTZ), NULL)"


def parsed_rows(sheet: Sheet) -> str:
    """Return a subquery for a sheet's typed rows, including ``raw_id`` and ``bad_columns``."""
    cast_exprs = ", ".join(
        f"{cast_cell(sheet, name)} AS {name}" for name in sheet.columns
    )
    bad_column_exprs = ", ".join(
        f"if(cells.{name} IS NOT NULL AND {cast_cell(sheet, name)} IS NULL, '{name}', NULL)"
        for name in sheet.typed_columns
    )
    return f"""(
        SELECT export_date, {cast_exprs}, cells.id AS raw_id,
               list_filter([{bad_column_exprs}], lambda name: name IS NOT NULL) AS bad_columns
        FROM {cleaned_rows(sheet)} AS cells)"""


def latest_loaded_export(sheet: Sheet) -> str:
    """Return a subquery for the typed rows of a sheet's latest export. It yields no rows if any cell is invalid."""
    return f"""(
        SELECT {", ".join(sheet.columns)} FROM {parsed_rows(sheet)}
        WHERE export_date = (SELECT max(export_date) FROM {sheet.source})
        QUALIFY max(len(bad_columns)) OVER () = 0)"""


def message_export(offset: int) -> str:
    """Return a subquery for the raw rows of a message export: ``offset`` 0 is the latest, 1 the previous, and so on."""
    return f"""(
        SELECT * EXCLUDE (export_date) FROM message_sheet
        QUALIFY dense_rank() OVER (ORDER BY export_date DESC) = {offset + 1})"""


def url_parameter(name: str) -> str:
    return f"nullif(string_split(string_split(url, '{name}=')[2], '&')[1], '')"
