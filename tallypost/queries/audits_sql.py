"""Reference SQL for the queries in :mod:`tallypost.queries.audits`."""

from tallypost.queries.common_sql import (
    RUN_TIME,
    audit_log,
    duplicates,
    audit_findings,
    gaps,
    history,
    latest,
    micros,
    order_violations,
    routing_violations,
)

AUDIT_LOG_FULL = (
    f"SELECT * FROM {audit_log(audit_findings('messages', 'statuses', RUN_TIME))}"
)

_EARLIER_RUNS = [
    audit_findings(
        f"(FROM messages WHERE inserted_at < {cutoff})",
        f"(FROM statuses WHERE inserted_at < {cutoff})",
        cutoff,
    )
    for cutoff in (
        "TIMESTAMPTZ '2025-04-01 00:00:00+00'",
        "TIMESTAMPTZ '2025-06-01 00:00:00+00'",
    )
]

AUDIT_LOG_INCREMENTAL = f"SELECT * FROM {audit_log(*_EARLIER_RUNS, audit_findings('messages', 'statuses', RUN_TIME))}"

AUDIT_DUPLICATE_MESSAGES = f"SELECT * FROM {duplicates()}"

AUDIT_STATUS_ORDER = f"SELECT * FROM {order_violations(history())}"

AUDIT_ROUTING = f"SELECT * FROM {routing_violations(history())}"

COMPLETENESS_REPORT = f"""
    SELECT uuid AS message_uuid, id AS message_id, direction, message_type, inserted_at, external_timestamp,
           last_status, last_status_timestamp, issues, len(issues)::INT AS issue_count,
           ['MINOR', 'WARNING', 'CRITICAL'][least(len(issues), 3)] AS severity,
           array_to_string(issues, ', ') AS issue_description, {RUN_TIME} AS validation_timestamp
    FROM (
        SELECT *, [entry.key FOR entry IN map_entries(verdicts) IF entry.value] AS issues
        FROM (
            SELECT *, MAP {{
                'MISSING_INBOUND_CONTENT': direction = 'inbound' AND trim(concat(content), ' ') = '',
                'MISSING_OUTBOUND_CONTENT': direction = 'outbound' AND trim(concat(rendered_content), ' ') = '',
                'MISSING_SENDER': trim(concat(masked_from_addr), ' ') = '',
                'MISSING_ADDRESSEE': trim(concat(masked_addressees), ' ') = '',
                'MISSING_EXTERNAL_TIMESTAMP': external_timestamp IS NULL,
                'FUTURE_EXTERNAL_TIMESTAMP': {micros("inserted_at", "external_timestamp")} > 3600000000,
                'INVALID_STATUS_TIMESTAMP': last_status_timestamp < external_timestamp,
                'MISSING_STATUS_RECORDS': direction = 'outbound' AND message_uuid IS NULL}} AS verdicts
            FROM messages LEFT JOIN (SELECT DISTINCT message_uuid FROM statuses) ON message_uuid = uuid))
    WHERE len(issues) > 0"""

DAILY_ISSUE_RATES = f"""
    SELECT message_created_at::DATE AS day, count(*) AS message_count,
           count(*) FILTER (early) AS logical_errors, count(*) FILTER (unrouted) AS missing_routing,
           count(*) FILTER (early OR unrouted) / count(*) AS issue_rate
    FROM (SELECT *, least(read_at, delivered_at) < sent_at AS early,
                 CASE direction WHEN 'outbound' THEN concat(masked_addressees)
                                WHEN 'inbound' THEN concat(masked_sender) END = '' AS unrouted
          FROM {history()})
    GROUP BY day"""

DUPLICATE_BURSTS = f"""
    SELECT masked_from_addr, content, direction, first_at, max(inserted_at) AS last_at, count(*) AS row_count,
           min(id) FILTER (inserted_at = first_at) AS keep_id
    FROM (SELECT *, max(inserted_at) FILTER (gap_micros IS NULL OR gap_micros >= 10000000)
                        OVER (PARTITION BY masked_from_addr, content, direction ORDER BY inserted_at) AS first_at
          FROM {gaps()})
    GROUP BY masked_from_addr, content, direction, first_at HAVING count(*) > 1"""

MESSAGE_IDENTITY_CLUSTERS = """
    WITH RECURSIVE links AS (
             SELECT DISTINCT id, unnest(['u' || nullif(uuid, ''), 'x' || nullif(external_id, '')]) AS link
             FROM messages WHERE id IS NOT NULL),
         spokes AS (SELECT id, min(id) OVER (PARTITION BY link) AS hub FROM links WHERE link IS NOT NULL),
         edges(a, b) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
         reached(id, origin) AS (
             SELECT DISTINCT id, id FROM links WHERE id NOT IN (SELECT a FROM edges WHERE b < a)
             UNION SELECT b, origin FROM reached JOIN edges ON a = id)
    SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY id"""

AUDIT_OPT_OUTS = f"""
    WITH kept AS (
        SELECT *, lower(trim(content, ' ')) AS word FROM {latest()}
        WHERE id IS NOT NULL AND masked_from_addr <> '' AND masked_addressees <> '')
    SELECT sent.id AS message_id, sent.masked_addressees AS contact, sent.masked_from_addr AS service,
           sent.inserted_at, wish.id AS opt_out_id, wish.inserted_at AS opted_out_at
    FROM kept AS sent JOIN kept AS wish
        ON wish.masked_from_addr = sent.masked_addressees AND wish.masked_addressees = sent.masked_from_addr
    WHERE sent.direction = 'outbound' AND sent.message_type = 'template' AND wish.direction = 'inbound'
      AND wish.word IN ('stop', 'unsubscribe', 'start', 'subscribe') AND wish.inserted_at < sent.inserted_at
    QUALIFY row_number() OVER (PARTITION BY sent.id ORDER BY wish.inserted_at DESC, wish.id DESC) = 1
        AND wish.word IN ('stop', 'unsubscribe')"""
