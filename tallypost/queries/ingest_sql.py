"""SQL equivalents of the queries in :mod:`tallypost.queries.ingest`."""

from tallypost.queries.common_sql import (
    message_export,
    latest_loaded_export,
    parsed_rows,
    cleaned_rows,
)
from tallypost.sources.schemas import MESSAGES, SHEETS, STATUSES

LAND_EXPORTS = " UNION ALL ".join(f"""
    SELECT '{sheet.table}_' || strftime(export_date, '%Y%m%d') AS export_name,
           count(*) FILTER (list_sum(lengths) = 0) AS rows_dropped,
           count(*) FILTER (list_sum(lengths) > 0) AS rows_landed,
           sum(len(list_filter(lengths, lambda n: n > 0)))::BIGINT AS filled_cells,
           sum(list_sum(lengths))::BIGINT AS total_chars
    FROM (SELECT export_date, [coalesce(length(cell), 0) FOR cell IN [{", ".join(sheet.columns)}]] AS lengths
          FROM {sheet.source})
    GROUP BY export_date""" for sheet in SHEETS)

LOAD_MESSAGES = f"SELECT * FROM {latest_loaded_export(MESSAGES)}"

LOAD_STATUSES = f"SELECT * FROM {latest_loaded_export(STATUSES)}"

VALIDATE_EXPORTS = " UNION ALL ".join(f"""
    SELECT '{sheet.source}' AS sheet, export_date, column_name,
           count(*) FILTER (is_null AND NOT is_bad) AS null_cells,
           count(*) FILTER (is_bad) AS invalid_cells,
           sum(count(*) FILTER (is_bad)) OVER (PARTITION BY export_date) = 0 AS loadable
    FROM (SELECT DISTINCT export_date, unnest({sheet.typed_columns}) AS column_name FROM {sheet.source})
    LEFT JOIN (SELECT *, list_contains(bad_columns, column_name) AS is_bad
               FROM (SELECT export_date, bad_columns, unnest({sheet.typed_columns}) AS column_name,
                            unnest([{", ".join(f"{name} IS NULL" for name in sheet.typed_columns)}]) AS is_null
                     FROM {parsed_rows(sheet)})) USING (export_date, column_name)
    GROUP BY export_date, column_name""" for sheet in SHEETS)

BACKFILL_WITH_QUARANTINE = f"""
    SELECT export_date, raw_id, if(is_good, 'loaded', 'quarantined') AS outcome, bad_columns,
           if(is_good, id, NULL) AS id, if(is_good, uuid, NULL) AS uuid, if(is_good, inserted_at, NULL) AS inserted_at
    FROM (SELECT *, len(bad_columns) = 0 AS is_good FROM {parsed_rows(MESSAGES)})"""

UPSERT_EXPORTS_BY_KEY = f"""
    SELECT * FROM {cleaned_rows(MESSAGES)} QUALIFY id IS NULL OR export_date = max(export_date) OVER (PARTITION BY id)"""

EXPORT_CHANGES = f"""
    WITH older AS (SELECT DISTINCT nullif(COLUMNS(*), '') AS '\\0' FROM {message_export(1)} WHERE id <> ''),
         newer AS (SELECT DISTINCT nullif(COLUMNS(*), '') AS '\\0' FROM {message_export(0)} WHERE id <> ''),
         differing AS (SELECT DISTINCT id FROM ((FROM older EXCEPT FROM newer) UNION (FROM newer EXCEPT FROM older)))
    SELECT id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
           old_rows, new_rows
    FROM (SELECT id, (SELECT count(*) FROM older WHERE older.id = differing.id) AS old_rows,
                 (SELECT count(*) FROM newer WHERE newer.id = differing.id) AS new_rows
          FROM differing)"""

_MESSAGE_COLUMN_LIST = ", ".join(MESSAGES.columns)

EXPORT_SNAPSHOTS = f"""
    WITH days AS (
             SELECT export_date, row_number() OVER in_order AS position, lead(export_date) OVER in_order AS next_date
             FROM (SELECT DISTINCT export_date FROM message_sheet) WINDOW in_order AS (ORDER BY export_date)),
         runs AS (
             SELECT *, position - row_number() OVER (PARTITION BY {_MESSAGE_COLUMN_LIST} ORDER BY position) AS run
             FROM (SELECT DISTINCT * FROM {cleaned_rows(MESSAGES)}) JOIN days USING (export_date))
    SELECT {_MESSAGE_COLUMN_LIST}, min(export_date) AS valid_from, last(next_date ORDER BY position) AS valid_to
    FROM runs GROUP BY {_MESSAGE_COLUMN_LIST}, run"""
