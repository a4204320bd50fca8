"""SQL equivalents of the queries in :mod:`tallypost.queries.reports`."""

from tallypost.queries.common_sql import (
    CALENDAR,
    RUN_TIME,
    history,
    latest,
    micros,
    url_parameter,
)

_READ_ELIGIBLE = (
    f"(FROM {history()} WHERE direction = 'outbound' AND failed_at IS NULL)"
)
_MICROS_PER_DAY = 86_400_000_000
_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_HAVERSINE_MILES = """7922 * asin(least(1, sqrt(abs(
    sin(radians(latitude - other_latitude) / 2) ^ 2
    + sin(radians(longitude - other_longitude) / 2) ^ 2 * cos(radians(latitude)) * cos(radians(other_latitude))))))"""

WEEKLY_USER_TRENDS = f"""
    SELECT date_trunc('week', inserted_at)::DATE AS week, count(DISTINCT masked_from_addr) AS senders,
           count(DISTINCT masked_addressees) AS addressees, senders + addressees AS total_users,
           count(DISTINCT masked_from_addr) FILTER (direction = 'inbound') AS active_users
    FROM {latest()} WHERE inserted_at IS NOT NULL GROUP BY week"""

WEEKLY_RETENTION = f"""
    WITH activity AS (
             SELECT DISTINCT masked_from_addr, date_trunc('week', inserted_at)::DATE AS week FROM {latest()}
             WHERE direction = 'inbound' AND inserted_at IS NOT NULL AND masked_from_addr <> ''),
         cohorts AS (
             SELECT masked_from_addr, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS members
             FROM activity GROUP BY masked_from_addr)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
           count(*) / members AS retention
    FROM activity JOIN cohorts USING (masked_from_addr) GROUP BY cohort_week, weeks_since, members"""

DATE_SPINE_DAILY_VOLUME = f"""
    SELECT date_day, count(*) FILTER (direction = 'inbound') AS inbound_rows,
           count(*) FILTER (direction = 'outbound') AS outbound_rows, count(inserted_at) AS total_rows
    FROM {CALENDAR} LEFT JOIN messages ON inserted_at::DATE = date_day GROUP BY date_day"""

ACTIVE_SUBSCRIPTIONS_DAILY = f"""
    SELECT programme, date_day,
           count(DISTINCT subscription_id) FILTER (valid_from <= date_day AND (valid_to > date_day OR valid_to IS NULL))
               AS active_subscriptions
    FROM subscriptions, {CALENDAR} GROUP BY programme, date_day"""

READ_FRACTION = f"""
    SELECT count(*) AS eligible, count(read_at) AS read_messages, read_messages / nullif(eligible, 0) AS read_fraction,
           printf('Fraction of non-failed outbound messages that were read: %.2f%%',
                  round_even(10000 * read_messages / nullif(eligible, 0), 0) / 100) AS report_text
    FROM {_READ_ELIGIBLE}"""

TIME_TO_READ_HISTOGRAM = f"""
    WITH waits AS (SELECT {micros("sent_at", "read_at")}::HUGEINT AS wait FROM {_READ_ELIGIBLE} WHERE wait IS NOT NULL),
         bins AS (SELECT *, unnest(generate_series(1, bin_count)) AS bin
                  FROM (SELECT min(wait) AS low, max(wait) - low AS span, if(span = 0, 1, 50) AS bin_count FROM waits)
                  WHERE low IS NOT NULL)
    SELECT bin::INT AS bin, (low * 50 + span * (bin - 1)) / 5e7 AS lower_seconds,
           (low * 50 + span * bin) / 5e7 AS upper_seconds,
           (SELECT count(*) FROM waits
            WHERE (wait - low) * 50 >= span * (bin - 1) AND ((wait - low) * 50 < span * bin OR bin = bin_count))
               AS message_count
    FROM bins"""

OUTBOUND_STATUS_LAST_WEEK = f"""
    SELECT unnest(['sent', 'delivered', 'read', 'failed']) AS status,
           unnest([count(sent_at), count(delivered_at), count(read_at), count(failed_at)]) AS message_count
    FROM (FROM {history()} QUALIFY message_created_at >= max(message_created_at) OVER () - INTERVAL 168 HOUR)
    WHERE direction = 'outbound'"""

DELIVERY_FUNNEL_WEEKLY = f"""
    SELECT date_trunc('week', message_created_at)::DATE AS week, message_type, count(*) AS message_count,
           count(sent_at) AS sent_count, count(delivered_at) AS delivered_count, count(read_at) AS read_count,
           count(failed_at) AS failed_count, delivered_count / nullif(sent_count, 0) AS delivery_rate,
           read_count / nullif(delivered_count, 0) AS read_rate
    FROM {history()} WHERE direction = 'outbound' AND message_created_at IS NOT NULL GROUP BY week, message_type"""

TEMPLATE_PERFORMANCE = f"""
    SELECT content, count(*) AS message_count, count(DISTINCT masked_addressees) AS recipients,
           count(failed_at) AS failed_count,
           avg((read_at IS NOT NULL)::INT) FILTER (failed_at IS NULL) AS read_fraction,
           quantile_disc(seconds_to_read::BIGINT, 0.5) FILTER (failed_at IS NULL) AS median_seconds
    FROM {history()} WHERE direction = 'outbound' AND message_type = 'template' AND content IS NOT NULL
    GROUP BY content"""

STATUS_TRANSITIONS = f"""
    SELECT from_status, status AS to_status, count(*) AS transition_count,
           avg({micros("from_time", "timestamp")}) / 1e6 AS mean_seconds
    FROM (SELECT *, lag(status) OVER in_order AS from_status, lag(timestamp) OVER in_order AS from_time
          FROM statuses WHERE message_uuid IS NOT NULL AND status IS NOT NULL AND timestamp IS NOT NULL
          WINDOW in_order AS (PARTITION BY message_uuid ORDER BY timestamp, id, status))
    GROUP BY from_status, to_status"""

REPLY_LATENCY = f"""
    WITH kept AS (FROM {latest()} WHERE id IS NOT NULL AND inserted_at IS NOT NULL)
    SELECT reply.id AS inbound_id, prompt.id AS outbound_id,
           {micros("prompt.inserted_at", "reply.inserted_at")} AS wait_micros
    FROM (FROM kept WHERE direction = 'inbound') AS reply
    LEFT JOIN (FROM kept WHERE direction = 'outbound' AND masked_addressees <> '' AND masked_from_addr <> '') AS prompt
      ON prompt.masked_addressees = reply.masked_from_addr AND prompt.masked_from_addr = reply.masked_addressees
     AND prompt.inserted_at < reply.inserted_at AND prompt.inserted_at >= reply.inserted_at - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY reply.id ORDER BY prompt.inserted_at DESC, prompt.id DESC) = 1"""

CONVERSATION_SESSIONS = f"""
    WITH turns AS (
             SELECT inserted_at, direction = 'inbound' AS is_inbound,
                    if(is_inbound, masked_from_addr, masked_addressees) AS contact,
                    if(is_inbound, masked_addressees, masked_from_addr) AS service
             FROM {latest()}
             WHERE direction IN ('inbound', 'outbound') AND inserted_at IS NOT NULL
               AND masked_from_addr <> '' AND masked_addressees <> ''),
         paused AS (
             SELECT *, {micros("lag(inserted_at) OVER pair", "inserted_at")} AS pause FROM turns
             WINDOW pair AS (PARTITION BY contact, service ORDER BY inserted_at))
    SELECT contact, service, started_at, max(inserted_at) AS ended_at, count(*) AS message_count,
           count(*) FILTER (is_inbound) AS inbound_count
    FROM (SELECT *, max(inserted_at) FILTER (pause IS NULL OR pause > {_MICROS_PER_DAY})
                        OVER (PARTITION BY contact, service ORDER BY inserted_at) AS started_at
          FROM paused)
    GROUP BY contact, service, started_at"""

CAMPAIGN_LINK_REPORT = f"""
    SELECT {url_parameter("utm_campaign")} AS campaign, message_type, count(DISTINCT visit_id) AS visits,
           count(DISTINCT masked_contact) AS visitors, count(DISTINCT message_id) AS linked_messages
    FROM link_visits LEFT JOIN {latest()} ON id = message_id GROUP BY campaign, message_type"""

HAVERSINE_BETWEEN_SHARES = f"""
    SELECT share_id, previous_share_id, if(previous_share_id IS NULL, NULL, {_HAVERSINE_MILES}) AS distance_mi,
           distance_mi * 1.60934 AS distance_km
    FROM (SELECT *, lag(share_id) OVER in_order AS previous_share_id, lag(latitude) OVER in_order AS other_latitude,
                 lag(longitude) OVER in_order AS other_longitude
          FROM location_shares WHERE masked_contact IS NOT NULL AND shared_at IS NOT NULL AND {_VALID_COORDINATES}
          WINDOW in_order AS (PARTITION BY masked_contact ORDER BY shared_at, share_id))"""

NEAREST_POSTAL_AREA = f"""
    WITH centres AS (
             SELECT pincode, list_avg([point[2] FOR point IN points]) AS other_latitude,
                    list_avg([point[1] FOR point IN points]) AS other_longitude
             FROM (SELECT pincode, array_pop_back(geometry.coordinates[1]) AS points FROM postal_areas)
             WHERE list_bool_and([coalesce(isfinite(point[1] + point[2]), false) FOR point IN points])),
         nearest AS (
             SELECT share_id, pincode, {_HAVERSINE_MILES} * 1.60934 AS distance_km
             FROM (FROM location_shares WHERE {_VALID_COORDINATES}), centres
             QUALIFY row_number() OVER (PARTITION BY share_id ORDER BY distance_km, pincode) = 1)
    SELECT share_id, pincode, distance_km FROM location_shares LEFT JOIN nearest USING (share_id)"""

_OUTBOUND_WITH_CONTACT = f"""(
    SELECT *, masked_addressees AS contact, delivered_at IS NOT NULL OR read_at IS NOT NULL AS arrived
    FROM {history()}
    WHERE direction = 'outbound' AND message_created_at IS NOT NULL AND trim(masked_addressees, ' ') <> '')"""

UNREACHABLE_CONTACTS = f"""
    SELECT contact, last_reached_at, min(message_created_at) AS failing_since, count(*) AS failures
    FROM (SELECT *, max(message_created_at) FILTER (arrived) OVER (PARTITION BY contact) AS last_reached_at
          FROM {_OUTBOUND_WITH_CONTACT})
    WHERE failed_at IS NOT NULL AND NOT arrived AND coalesce(message_created_at > last_reached_at, true)
    GROUP BY contact, last_reached_at HAVING failures >= 3"""

SUBSCRIPTION_COVERAGE_WEEKLY = f"""
    SELECT week, subscribed, count(*) AS message_count, count(read_at) AS read_count,
           read_count / message_count AS read_fraction
    FROM (SELECT read_at, date_trunc('week', message_created_at)::DATE AS week, EXISTS (
              FROM subscriptions WHERE masked_contact = contact AND valid_from <= message_created_at::DATE
                                   AND coalesce(valid_to > message_created_at::DATE, true)) AS subscribed
          FROM {_OUTBOUND_WITH_CONTACT} WHERE message_type = 'template')
    GROUP BY week, subscribed"""

POSTAL_AREA_REACH = f"""
    WITH areas AS MATERIALIZED (
             SELECT row_number() OVER () AS area, pincode, geometry.coordinates AS rings FROM postal_areas
             WHERE list_bool_and([coalesce(abs(p[1]) <= 180 AND abs(p[2]) <= 90, false) FOR p IN flatten(rings)])),
         edges AS (
             SELECT area, pincode, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
             FROM (SELECT *, unnest(rings) AS ring FROM areas)),
         inside AS (
             SELECT pincode, share_id, masked_contact
             FROM (FROM location_shares WHERE {_VALID_COORDINATES})
             JOIN edges ON latitude >= least(a[2], b[2]) AND latitude < greatest(a[2], b[2])
             WHERE longitude < a[1] + (b[1] - a[1]) * (latitude - a[2]) / (b[2] - a[2])
             GROUP BY area, pincode, share_id, masked_contact HAVING count(*) % 2 = 1)
    SELECT pincode, count(DISTINCT share_id) AS pins, count(DISTINCT masked_contact) AS contacts
    FROM postal_areas LEFT JOIN inside USING (pincode) GROUP BY pincode"""

POSTAL_ZONE_REACH = POSTAL_AREA_REACH.replace("postal_areas", "postal_zones").replace(
    "location_shares", "grid_shares"
)

TIME_TO_READ_CURVE = f"""
    WITH waits AS (
             SELECT message_type, coalesce(read_at <= {RUN_TIME}, false) AS was_read,
                    greatest({micros("sent_at", f"if(was_read, read_at, {RUN_TIME})")}, 0) // 3600000000 + 1 AS hours
             FROM {_READ_ELIGIBLE} WHERE sent_at <= {RUN_TIME}),
         steps AS (
             SELECT waits.message_type, within_hours, count(*) AS unread_before,
                    count(*) FILTER (was_read AND hours = within_hours) AS newly_read
             FROM (SELECT DISTINCT message_type, hours AS within_hours FROM waits WHERE was_read AND hours <= 168) step
             JOIN waits ON waits.message_type IS NOT DISTINCT FROM step.message_type AND hours >= within_hours
             GROUP BY ALL)
    SELECT *, 1 - product(1 - newly_read / unread_before) OVER so_far AS read_share
    FROM steps WINDOW so_far AS (PARTITION BY message_type ORDER BY within_hours)"""
