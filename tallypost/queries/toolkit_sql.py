"""SQL equivalents of the queries in :mod:`tallypost.queries.toolkit`."""

from tallypost.functions.keys import NULL_PLACEHOLDER
from tallypost.queries.common_sql import (
    micros,
    receipt_times,
    url_parameter,
    whole_seconds,
)
from tallypost.sources.schemas import KNOWN_STATUSES, MESSAGES, TEXT, UUID

_TEXT_COLUMNS = [
    name
    for name, column_type in MESSAGES.columns.items()
    if column_type in (TEXT, UUID)
]


def _slugify(expr: str) -> str:
    return f"regexp_replace(regexp_replace(lower({expr}), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g')"


def _date_diff(unit: str, seconds_per_unit: int) -> str:
    truncated = (
        f"date_trunc('{unit}', {column})" for column in ("timestamp", "inserted_at")
    )
    return f"{micros(*truncated)} // {seconds_per_unit * 1_000_000} AS diff_{unit}s"


COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, count({name}) / nullif(count(*), 0) AS not_null_proportion,
           {f"count(*) FILTER (trim({name}, ' ') = '')" if name in _TEXT_COLUMNS else "NULL"}::BIGINT AS empty_count,
           {f"max(length({name}))" if name in _TEXT_COLUMNS else "NULL"}::INT AS max_length
    FROM messages""" for name in MESSAGES.columns)

SELECT_COLUMNS_EXCEPT = (
    r"SELECT COLUMNS(* EXCLUDE (uuid, updated_at)) AS 'src_\0_raw' FROM statuses"
)

EMPTY_TEXT_TO_NULL = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM messages"""

DEDUPLICATE_RECEIPTS = """
    SELECT * FROM statuses
    QUALIFY row_number() OVER (PARTITION BY message_id, status
                               ORDER BY timestamp, inserted_at, id, uuid, message_uuid, number_id, updated_at) = 1"""

PIVOT_STATUS_COUNTS = f"""
    SELECT number_id, {", ".join(f"count(*) FILTER (status = '{status}') AS n_{status}" for status in KNOWN_STATUSES)},
           count(DISTINCT message_id) FILTER (status = 'read') AS read_messages,
           count(DISTINCT message_id) FILTER (status = 'failed') AS failed_messages,
           count(*) FILTER (status <> 'sent') AS n_not_sent
    FROM statuses GROUP BY number_id"""

PIVOT_DISCOVERED_VALUES = f"""
    WITH named AS (SELECT direction, 'n_' || {_slugify("message_type")} AS name FROM messages)
    SELECT direction, column_name, count(*) FILTER (name = column_name) AS message_count
    FROM named, (SELECT DISTINCT name AS column_name FROM named WHERE name IS NOT NULL)
    GROUP BY direction, column_name"""

UNPIVOT_MESSAGE_FIELDS = """
    SELECT id, uuid,
           unnest(['message_type', 'author_type', 'direction', 'is_deleted', 'last_status', 'source_type'])
               AS field_name,
           unnest([message_type, author_type, direction, is_deleted::VARCHAR, last_status, source_type]) AS value
    FROM messages"""

UNION_UNLIKE_TABLES = """
    SELECT * FROM (
        SELECT 'status_sheet' AS source_table, export_date::VARCHAR AS export_date, id, status, message_id,
               NULL AS direction
        FROM status_sheet
        UNION ALL SELECT 'statuses', NULL, id::VARCHAR, status, message_id::VARCHAR, NULL FROM statuses
        UNION ALL SELECT 'messages', NULL, id::VARCHAR, NULL, NULL, direction FROM messages)
    WHERE id IS NOT NULL"""

TOP_COLUMN_VALUES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, content))::INT AS position, content AS value,
           count(*) AS row_count
    FROM messages WHERE direction = 'inbound' GROUP BY content QUALIFY position <= 100"""

SURROGATE_KEYS = f"""
    SELECT id, message_id, status, number_id,
           md5(array_to_string([coalesce(part, '{NULL_PLACEHOLDER}') FOR part IN parts], '-')) AS surrogate_key,
           md5(concat(message_id, '-', status, '-', number_id)) AS legacy_key
    FROM (SELECT *, [message_id::VARCHAR, status, number_id::VARCHAR] AS parts FROM statuses)"""

SLUGIFY_LABELS = rf"""
    SELECT programme, regexp_replace({_slugify("programme")}, '^[0-9]', '_\0') AS slug, count(*) AS row_count
    FROM subscriptions GROUP BY programme"""

SAFE_ADD_AND_DIVIDE = f"""
    SELECT message_id, {whole_seconds("sent_at", "delivered_at")} AS delivery_seconds,
           {whole_seconds("delivered_at", "read_at")} AS reading_seconds,
           coalesce(delivery_seconds, 0) + coalesce(reading_seconds, 0) AS total_seconds,
           delivery_seconds / nullif(total_seconds, 0) AS delivery_share
    FROM {receipt_times()}"""

BUCKET_RECEIPT_LAGS = f"""
    SELECT status,
           CASE WHEN lag < 1000000 THEN 0 WHEN lag >= 61000000 THEN 13 ELSE (lag - 1000000) // 5000000 + 1 END::INT
               AS bucket,
           count(*) AS row_count
    FROM (SELECT status, {micros("timestamp", "inserted_at")} AS lag FROM statuses) GROUP BY status, bucket"""

DATE_PART_ARITHMETIC = f"""
    SELECT id, timestamp, inserted_at, {_date_diff("second", 1)}, {_date_diff("minute", 60)},
           {_date_diff("hour", 3_600)}, {_date_diff("day", 86_400)},
           (year(inserted_at) - year(timestamp)) * 12 + month(inserted_at) - month(timestamp) AS diff_months,
           year(inserted_at) - year(timestamp) AS diff_years, date_trunc('week', timestamp)::DATE AS week_start,
           timestamp + INTERVAL 1 MONTH AS month_later
    FROM statuses"""

NUMBER_SERIES = "SELECT row_number() OVER () AS generated_number FROM statuses"

URL_HOST_AND_PATH = """
    SELECT visit_id, regexp_split_to_array(hostward, '[/?]')[1] AS host,
           CASE WHEN contains(pathward, '/') THEN string_split(pathward[strpos(pathward, '/') + 1:], '?')[1]
                WHEN contains(pathward, '?') THEN '' ELSE pathward END AS path
    FROM (SELECT visit_id, url.replace('http://', '').replace('https://', '') AS pathward,
                 url.replace('android-app://', '').replace('http://', '').replace('https://', '') AS hostward
          FROM link_visits)"""

URL_PARAMETERS = f"""
    SELECT visit_id, {url_parameter("utm_source")} AS utm_source, {url_parameter("utm_medium")} AS utm_medium,
           {url_parameter("utm_campaign")} AS utm_campaign
    FROM link_visits"""

QUERY_RESULT_LOOKUPS = """
    SELECT (SELECT max(timestamp) FROM statuses) AS newest_receipt,
           coalesce((SELECT number_id FROM statuses WHERE number_id IS NOT NULL
                     GROUP BY number_id ORDER BY count(*) DESC, number_id LIMIT 1), -1) AS busiest_number,
           coalesce((SELECT min(id) FROM statuses WHERE status = 'expired'), -1) AS first_expired,
           coalesce(list(status ORDER BY status), []) AS status_values,
           coalesce(list(row_count ORDER BY status), []) AS status_counts
    FROM (SELECT status, count(*) AS row_count FROM statuses WHERE status IS NOT NULL GROUP BY status)"""
