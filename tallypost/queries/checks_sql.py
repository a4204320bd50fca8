"""SQL equivalents of the queries in :mod:`tallypost.queries.checks`."""

from tallypost.queries.common_sql import latest, message_export
from tallypost.sources.schemas import KNOWN_STATUSES

CHECK_SUITE_RUN = f"""
    SELECT check_name, failures,
           CASE WHEN failures = 0 THEN 'pass' WHEN failures > tolerated THEN 'fail' ELSE 'warn' END AS outcome
    FROM (
        SELECT 'id_not_null' AS check_name, count(*) AS failures, 0 AS tolerated FROM messages WHERE id IS NULL
        UNION ALL SELECT 'id_unique', count(id), NULL FROM (SELECT id FROM messages GROUP BY id HAVING count(*) > 1)
        UNION ALL SELECT 'template_is_rendered', count(*) - count(rendered_content), 10 FROM messages
                  WHERE direction = 'outbound' AND message_type = 'template'
        UNION ALL SELECT 'status_accepted', count(DISTINCT status), 10 FROM statuses
                  WHERE status NOT IN {KNOWN_STATUSES}
        UNION ALL SELECT 'receipt_has_message', count(message_id), 100
                  FROM statuses ANTI JOIN messages ON messages.id = message_id
        UNION ALL SELECT 'updated_after_insert', count(*), 0 FROM statuses WHERE updated_at < inserted_at)"""

CHECK_NOT_NULL_AND_UNIQUE = """
    SELECT column_name, if(value IS NULL, 'null', 'duplicate') AS problem, value, count(*) AS row_count
    FROM (SELECT unnest(['id', 'uuid']) AS column_name, unnest([id::VARCHAR, uuid]) AS value FROM statuses)
    GROUP BY column_name, value HAVING value IS NULL OR count(*) > 1"""

CHECK_UNIQUE_COMBINATION = """
    SELECT message_id, status, timestamp, count(*) AS row_count FROM statuses GROUP BY ALL HAVING count(*) > 1"""

CHECK_ACCEPTED_RANGE = """
    SELECT share_id, 'latitude' AS column_name, latitude AS value FROM location_shares
    WHERE abs(latitude) > 90 OR isnan(latitude)
    UNION ALL SELECT share_id, 'longitude', longitude FROM location_shares
    WHERE abs(longitude) >= 180 OR isnan(longitude)"""

CHECK_ACCEPTED_VALUES = f"""
    SELECT 'accepted' AS rule, status AS value, count(*) AS row_count FROM statuses
    WHERE status NOT IN {KNOWN_STATUSES} GROUP BY status
    UNION ALL SELECT 'not_accepted', content, count(*) FROM messages
    WHERE content IN ('NA', 'N/A', 'null', '') GROUP BY content"""

CHECK_NOT_EMPTY_STRING = """
    SELECT * FROM (
        SELECT id, uuid,
               unnest(['masked_addressees', 'masked_from_addr', 'content', 'rendered_content']) AS column_name,
               unnest([masked_addressees, masked_from_addr, content, rendered_content]) AS value
        FROM messages)
    WHERE if(column_name = 'rendered_content', value, trim(value, ' ')) = ''"""

CHECK_EXPRESSION_IS_TRUE = """
    SELECT id, uuid, external_timestamp, inserted_at, updated_at FROM messages
    WHERE updated_at < inserted_at OR external_timestamp > inserted_at"""

CHECK_AT_LEAST_ONE = """
    SELECT masked_from_addr, direction, count(*) AS row_count FROM messages
    GROUP BY masked_from_addr, direction HAVING count(last_status) = 0"""

CHECK_NOT_CONSTANT = """
    SELECT masked_addressees, any_value(message_type) AS constant_value FROM messages
    GROUP BY masked_addressees HAVING count(DISTINCT message_type) = 1"""

CHECK_NOT_NULL_PROPORTION = """
    SELECT direction, message_type, count(content) / count(*) AS not_null_proportion FROM messages
    GROUP BY direction, message_type HAVING 100 * count(content) NOT BETWEEN 50 * count(*) AND 99 * count(*)"""

CHECK_RECENCY = """
    SELECT number_id, max(inserted_at) AS most_recent, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS threshold,
           most_recent::DATE < threshold::DATE AS stale_by_date
    FROM statuses GROUP BY number_id HAVING most_recent < threshold"""

CHECK_SEQUENTIAL_IDS = """
    SELECT id, lag(id) OVER (ORDER BY id) AS previous_id FROM statuses WHERE id IS NOT NULL
    QUALIFY id <> previous_id::HUGEINT + 1"""

CHECK_SEQUENTIAL_DAYS = """
    SELECT number_id, day, lag(day) OVER (PARTITION BY number_id ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT number_id, inserted_at::DATE AS day FROM statuses WHERE inserted_at IS NOT NULL)
    QUALIFY day - previous_day > 1"""

CHECK_EXCLUSIVE_RANGES = """
    SELECT gaps, subscription_id, valid_from, valid_to, next_from, coalesce(valid_from < valid_to, false) AS bounds_ok,
           coalesce(fits, is_last) AS next_ok
    FROM (SELECT *, unnest(['allowed', 'not_allowed', 'required']) AS gaps,
                 unnest([valid_to <= next_from, valid_to = next_from, valid_to < next_from]) AS fits
          FROM (SELECT *, lead(valid_from) OVER in_order AS next_from, lead(false, 1, true) OVER in_order AS is_last
                FROM subscriptions WINDOW in_order AS (PARTITION BY subscription_id ORDER BY valid_from, valid_to)))
    WHERE NOT (bounds_ok AND next_ok)"""

CHECK_EXCLUSIVE_RANGES_GLOBAL = """
    SELECT inserted_at AS lower_bound, updated_at AS upper_bound, lead(inserted_at) OVER in_order AS next_lower_bound,
           coalesce(lower_bound <= upper_bound, false) AS bounds_ok,
           coalesce(upper_bound <= next_lower_bound, lead(false, 1, true) OVER in_order) AS next_ok
    FROM statuses WINDOW in_order AS (ORDER BY inserted_at, updated_at) QUALIFY NOT (bounds_ok AND next_ok)"""

CHECK_RELATIONSHIPS = """
    SELECT statuses.id AS status_id, message_id, status
    FROM statuses ANTI JOIN (FROM messages WHERE direction = 'outbound') AS outbound ON outbound.id = message_id
    WHERE status IN ('sent', 'delivered') AND message_id IS NOT NULL"""

CHECK_CARDINALITY_EQUALITY = """
    WITH a AS (SELECT id AS value, count(*) AS num_rows FROM messages WHERE direction = 'outbound' GROUP BY id),
         b AS (SELECT message_id, count(*) FROM statuses WHERE status = 'sent' GROUP BY message_id)
    SELECT 'a' AS side, * FROM (FROM a EXCEPT FROM b) UNION ALL SELECT 'b', * FROM (FROM b EXCEPT FROM a)"""

CHECK_EQUAL_ROWCOUNT = """
    SELECT day_a, day_b, count_a, count_b, abs(count_a - count_b) AS diff_count,
           coalesce(sum(diff_count) OVER (), 0)::BIGINT AS failures
    FROM (SELECT inserted_at::DATE AS day_a, count(*) AS count_a FROM messages WHERE direction = 'outbound' GROUP BY 1)
    FULL JOIN (SELECT inserted_at::DATE AS day_b, count(*) AS count_b FROM statuses WHERE status = 'sent' GROUP BY 1)
      ON day_a = day_b"""

CHECK_FEWER_ROWS_THAN = """
    WITH counts AS (SELECT status, number_id, timestamp::DATE AS day, count(*) AS n FROM statuses GROUP BY ALL)
    SELECT a.number_id AS number_a, a.day AS day_a, b.number_id AS number_b, b.day AS day_b,
           a.n AS count_a, b.n AS count_b,
           CASE WHEN a.n > b.n THEN a.n - b.n WHEN a.n = b.n THEN 1 ELSE 0 END AS row_count_delta,
           (sum(row_count_delta) OVER ())::BIGINT AS failures
    FROM (FROM counts WHERE status = 'read') AS a FULL JOIN (FROM counts WHERE status = 'delivered') AS b
      ON a.number_id = b.number_id AND a.day = b.day"""

CHECK_TABLE_EQUALITY = f"""
    WITH a AS {message_export(0)}, b AS {message_export(1)},
         only_a AS (FROM a EXCEPT FROM b), only_b AS (FROM b EXCEPT FROM a)
    SELECT *, 2 * greatest((SELECT count(*) FROM only_a), (SELECT count(*) FROM only_b)) AS failures
    FROM (SELECT 'a_minus_b' AS which_diff, * FROM only_a UNION ALL SELECT 'b_minus_a', * FROM only_b)"""

CHECK_LAST_STATUS_MATCHES = f"""
    SELECT id AS original_id, last_status AS actual, expected
    FROM {latest()} JOIN (
        SELECT message_id, first(status ORDER BY timestamp DESC, id DESC NULLS LAST, status DESC) AS expected
        FROM statuses WHERE status IS NOT NULL AND timestamp IS NOT NULL GROUP BY message_id) ON message_id = id
    WHERE last_status <> expected"""

CHECK_COLUMN_SET = """
    SELECT coalesce(expected, actual) AS column_name, if(actual IS NULL, 'missing', 'extra') AS problem
    FROM (SELECT unnest(['ID', 'STATUS', 'TIMESTAMP', 'UUID', 'MESSAGE_UUID', 'MESSAGE_ID', 'NUMBER_ID', 'INSERTED_AT',
                         'UPDATED_AT', 'ERROR_CODE']) AS expected)
    FULL JOIN (SELECT upper(column_name) AS actual FROM (DESCRIBE status_sheet)) ON actual = expected
    WHERE actual IS NULL OR expected IS NULL"""

CHECK_DISTRIBUTION_DRIFT = """
    WITH dated AS (
             SELECT date_trunc('week', inserted_at) AS week, message_type FROM messages WHERE inserted_at IS NOT NULL),
         counts AS (
             SELECT period, message_type, count(*) FILTER (week = period) AS later,
                    count(*) FILTER (week < period) AS earlier
             FROM (SELECT DISTINCT week AS period FROM dated)
             JOIN dated ON week BETWEEN period - INTERVAL 7 DAY AND period GROUP BY period, message_type),
         changes AS (
             SELECT *, sum(later) OVER pair::BIGINT AS row_count,
                    sum(earlier) OVER pair::BIGINT AS previous_rows,
                    abs(later * previous_rows - earlier * row_count) AS change,
                    greatest(count(*) OVER pair - 1, 1) AS freedom
             FROM counts WINDOW pair AS (PARTITION BY period))
    SELECT period, row_count, previous_rows, sum(change) / (2 * row_count * previous_rows) AS distance,
           first(message_type ORDER BY change DESC, message_type DESC NULLS LAST) AS most_changed
    FROM changes WHERE previous_rows > 0 GROUP BY period, row_count, previous_rows, freedom
    HAVING distance > 0.05 AND sum(change ^ 2 / (row_count * previous_rows * (later + earlier)))
                               > freedom * (1 - 2 / (9 * freedom) + 3.1 * sqrt(2 / (9 * freedom))) ^ 3"""

CHECK_RECEIPT_IDENTITY = """
    SELECT statuses.id AS status_id, message_id, message_uuid
    FROM statuses ANTI JOIN messages ON messages.id = message_id AND messages.uuid = message_uuid
    WHERE message_id IS NOT NULL AND message_uuid IS NOT NULL"""
