"""SQL equivalents of the queries in :mod:`tallypost.queries.streams` once all input has been processed."""

from tallypost.queries.common_sql import (
    RUN_TIME,
    duplicates,
    history,
    order_violations,
    parsed_rows,
    routing_violations,
)
from tallypost.sources.schemas import STATUSES

STREAM_LOAD_STATUSES = f"SELECT * EXCLUDE (raw_id, bad_columns) FROM {parsed_rows(STATUSES)} WHERE len(bad_columns) = 0"

STREAM_MESSAGE_HISTORY = f"SELECT * FROM {history()}"

STREAM_OPEN_ISSUES = f"""
    SELECT original_id, 'Logical Error' AS check_name, related_uuid, 'Critical' AS severity
    FROM {order_violations(history())}
    UNION SELECT original_id, check_name, related_uuid, 'High' FROM {routing_violations(history())}"""

STREAM_DUPLICATE_ALERTS = (
    f"SELECT DISTINCT message_id, related_uuid FROM {duplicates()}"
)

STREAM_HOURLY_STATUS_COUNTS = """
    SELECT date_trunc('hour', timestamp) AS hour_start, status, count(*) AS receipt_count
    FROM (SELECT DISTINCT message_id, status, timestamp FROM statuses)
    WHERE status IS NOT NULL AND timestamp IS NOT NULL GROUP BY hour_start, status"""

STREAM_UNDELIVERED_MESSAGES = f"""
    SELECT * FROM (SELECT id AS message_id, min(inserted_at) + INTERVAL 24 HOUR AS deadline
                   FROM messages WHERE direction = 'outbound' AND id IS NOT NULL GROUP BY id) AS due
    WHERE deadline <= {RUN_TIME} AND NOT EXISTS (
        FROM statuses WHERE statuses.message_id = due.message_id AND status IN ('delivered', 'read', 'failed')
                        AND timestamp <= deadline)"""
