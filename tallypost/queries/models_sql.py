"""SQL equivalents of the queries in :mod:`tallypost.queries.models`."""

from tallypost.queries.common_sql import (
    RUN_TIME,
    audit_log,
    audit_findings,
    history,
    latest,
    latest_loaded_export,
    parsed_rows,
)
from tallypost.queries.ingest_sql import LAND_EXPORTS
from tallypost.sources.schemas import KNOWN_STATUSES, MESSAGES, STATUSES

DAILY_REFRESH = f"""
    WITH receipts AS MATERIALIZED {latest_loaded_export(STATUSES)},
         loaded AS MATERIALIZED (
             SELECT * FROM {latest_loaded_export(MESSAGES)}
             WHERE EXISTS (FROM status_sheet) AND NOT EXISTS (
                 FROM {parsed_rows(STATUSES)}
                 WHERE len(bad_columns) > 0 AND export_date = (SELECT max(export_date) FROM status_sheet))),
         logged AS (SELECT related_uuid, list(check_name ORDER BY check_name) AS checks
                    FROM {audit_log(audit_findings("loaded", "receipts", RUN_TIME))} GROUP BY related_uuid)
    SELECT dimension.*, coalesce(checks, []) AS audit_checks
    FROM {history("loaded", "receipts")} AS dimension LEFT JOIN logged ON related_uuid = uuid"""

_DAILY_FINDINGS = audit_findings(
    "(FROM message_rows WHERE export_date = runs.day)",
    "(FROM status_rows WHERE export_date = runs.day)",
    "NULL",
)

_DAILY_RUNS = f"""
    WITH message_rows AS MATERIALIZED {parsed_rows(MESSAGES)},
         status_rows AS MATERIALIZED {parsed_rows(STATUSES)},
         runs(day) AS ((SELECT export_date FROM message_sheet INTERSECT SELECT export_date FROM status_sheet)
                       EXCEPT SELECT export_date FROM message_rows WHERE len(bad_columns) > 0
                       EXCEPT SELECT export_date FROM status_rows WHERE len(bad_columns) > 0),
         found AS (SELECT of_day.* REPLACE (runs.day::TIMESTAMPTZ AS execution_at)
                   FROM runs, LATERAL {_DAILY_FINDINGS} AS of_day)"""

DAILY_REFRESH_RESTART = f"{_DAILY_RUNS} SELECT * FROM {audit_log('FROM found')}"

RECLAIM_STORAGE = f"""{_DAILY_RUNS},
         last_messages AS (FROM message_rows WHERE export_date = (SELECT max(day) FROM runs))
    SELECT item, row_count AS live_rows, row_count AS stored_rows FROM (
        SELECT export_name AS item, rows_landed AS row_count FROM ({LAND_EXPORTS})
        UNION ALL SELECT 'messages', count(*) FROM last_messages
        UNION ALL SELECT 'statuses', count(*) FROM status_rows WHERE export_date = (SELECT max(day) FROM runs)
        UNION ALL SELECT unnest(['message_history', 'message_dimension']), count(*)
                  FROM (SELECT DISTINCT id FROM last_messages)
        UNION ALL SELECT 'audit_log', count(*) FROM {audit_log("FROM found")})"""

BUILD_MODELS = f"""
    SELECT 'stage_messages' AS model, 'view' AS kind, count(*) AS row_count FROM messages
    UNION ALL SELECT 'stage_statuses', 'view', count(status) FROM statuses
    UNION ALL SELECT 'message_history', 'table', count(*) FROM (SELECT DISTINCT id FROM messages)
    UNION ALL SELECT 'message_dimension', 'table', count(*) FROM (SELECT DISTINCT id FROM messages)
    UNION ALL SELECT 'audit_log', 'incremental', count(*)
              FROM {audit_log(audit_findings("messages", "statuses", RUN_TIME))}"""

STAGE_MESSAGES = """
    SELECT id AS message_id, uuid AS message_uuid, message_type, masked_addressees, masked_author,
           masked_from_addr AS masked_sender, direction, source_type, COLUMNS('^external_'), is_deleted,
           COLUMNS('^last_status'), content, author_type, rendered_content, COLUMNS('_at$')
    FROM messages"""

STAGE_STATUSES = """
    SELECT id AS status_id, uuid AS status_uuid, message_uuid, message_id, number_id, status, updated_at,
           timestamp AS status_timestamp, inserted_at AS status_inserted_at,
           row_number() OVER in_time_order AS status_sequence
    FROM statuses WHERE status IS NOT NULL
    WINDOW in_time_order AS (PARTITION BY message_uuid
                             ORDER BY timestamp, id, status, uuid, message_id, number_id, inserted_at, updated_at)"""

MESSAGE_HISTORY = f"SELECT * FROM {history()}"

MESSAGE_HISTORY_INCREMENTAL = MESSAGE_HISTORY

CONTACT_DIMENSION_UPSERT = f"""
    SELECT md5(masked_contact) AS contact_key, masked_contact,
           count(*) FILTER (inbound) AS inbound_messages, count(*) FILTER (NOT inbound) AS outbound_messages,
           count(read_at) FILTER (NOT inbound) AS read_messages,
           count(failed_at) FILTER (NOT inbound) AS failed_messages,
           min(message_created_at) AS first_message_at, max(message_created_at) FILTER (inbound) AS last_inbound_at
    FROM (SELECT *, direction = 'inbound' AS inbound, if(inbound, masked_sender, masked_addressees) AS masked_contact
          FROM {history()} WHERE direction IN ('inbound', 'outbound'))
    WHERE masked_contact <> '' GROUP BY masked_contact"""

HISTORY_RECONCILIATION = f"""
    SELECT source, inserted_at::DATE AS day, fate, count(*) AS row_count FROM (
        SELECT 'messages' AS source, messages.inserted_at,
               CASE WHEN messages IS DISTINCT FROM kept THEN if(messages.id IS NULL, 'no_id', 'superseded')
                    WHEN row_number() OVER (PARTITION BY messages) = 1 THEN 'kept' ELSE 'repeat' END AS fate
        FROM messages JOIN {latest()} AS kept ON messages.id IS NOT DISTINCT FROM kept.id
        UNION ALL
        SELECT 'statuses', inserted_at,
               CASE WHEN status IS NULL THEN 'no_status'
                    WHEN NOT EXISTS (FROM messages WHERE messages.id = message_id) THEN 'no_message'
                    WHEN status NOT IN {KNOWN_STATUSES} THEN 'unknown_status'
                    WHEN status = 'deleted' THEN 'used'
                    WHEN timestamp IS NULL THEN 'no_time'
                    WHEN timestamp < max(timestamp) OVER (PARTITION BY message_id, status) THEN 'superseded'
                    ELSE 'used' END
        FROM statuses)
    GROUP BY ALL"""

MESSAGE_TIMELINE = """
    SELECT row_number() OVER (ORDER BY external_timestamp, id, uuid, masked_author, body, direction, message_type,
                                       is_deleted) AS message_id,
           uuid AS message_uuid, external_timestamp::TIMESTAMP AS message_timestamp, masked_author AS sender,
           body AS message, direction, message_type, is_deleted
    FROM (SELECT *, coalesce(rendered_content, content) AS body FROM messages)"""

CLEAN_MESSAGES = f"""
    SELECT message_id, message_timestamp, sender, message, length(message)::INT AS message_length,
           coalesce(contains(lower(message), '<media omitted>'), false) AS has_media
    FROM ({MESSAGE_TIMELINE})"""
