"""Brute-force DuckDB reference queries that define the expected output of the social jobs."""


def _haversine_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def _local_time_sql(utc_timestamp: str) -> str:
    return f"timezone(timezone, timezone('UTC', {utc_timestamp}))"


_EVENT_TIME = "try_strptime(datetime, '%Y-%m-%d %H:%M:%S')"

GEO_EVENTS_ODS = "SELECT event_type, date, lat, lon, event.* FROM geo_events"

_LOCATED_EVENTS_CTES = f"""
flat AS ({GEO_EVENTS_ODS}),
nearest AS (
    SELECT p.lat, p.lon, c.id AS zone_id, c.city, c.timezone, {_haversine_km_sql("p.lat", "p.lon", "c.lat", "c.lng")} AS distance_km
    FROM (SELECT DISTINCT lat, lon FROM flat WHERE abs(lat) <= 90 AND abs(lon) <= 180) p, geo_cities c
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY distance_km, c.id) = 1
),
placed AS (SELECT * FROM flat JOIN nearest USING (lat, lon)),
messages AS (
    SELECT *, message_from AS user_id,
        row_number() OVER (
            PARTITION BY message_from ORDER BY date, message_ts NULLS FIRST, zone_id, datetime NULLS FIRST) AS seq
    FROM placed WHERE event_type = 'message' AND message_from IS NOT NULL
)"""

_STAYS_CTES = f"""{_LOCATED_EVENTS_CTES},
runs AS (
    SELECT user_id, zone_id, city, min(seq) AS first_seq, min(date) AS first_date, max(date) AS last_date,
        count(*) AS message_count
    FROM (SELECT *, seq - row_number() OVER (PARTITION BY user_id, zone_id ORDER BY seq) AS run FROM messages)
    GROUP BY user_id, zone_id, city, run
),
stays AS (
    SELECT *, row_number() OVER trail::INT AS stay_no,
        coalesce(lead(first_date) OVER trail - first_date, 1)::INT AS days_staying
    FROM runs WINDOW trail AS (PARTITION BY user_id ORDER BY first_seq)
)"""

GEO_NEAREST_CITY = f"""
WITH {_LOCATED_EVENTS_CTES}
SELECT event_type, date, message_id, message_from AS user_id, lat, lon, zone_id, city, timezone, distance_km
FROM flat LEFT JOIN nearest USING (lat, lon)"""

GEO_USER_STAYS = f"""
WITH {_STAYS_CTES}
SELECT user_id, stay_no, zone_id, first_date, last_date, message_count, days_staying FROM stays"""

GEO_USER_MART = f"""
WITH {_STAYS_CTES},
itineraries AS (
    SELECT user_id, arg_max(city, stay_no) FILTER (days_staying > 27) AS home_city, count(*)::INT AS travel_count,
        list(city ORDER BY stay_no) AS travel_array
    FROM stays GROUP BY user_id
)
SELECT user_id, city AS act_city, home_city, travel_count, travel_array, {_local_time_sql(_EVENT_TIME)} AS local_time
FROM (SELECT * FROM messages QUALIFY seq = max(seq) OVER (PARTITION BY user_id)) JOIN itineraries USING (user_id)"""

GEO_TRAVEL_FLOWS = f"""
WITH {_LOCATED_EVENTS_CTES}
SELECT date_trunc('month', b.date)::DATE AS month, a.zone_id AS from_zone_id, b.zone_id AS to_zone_id,
    count(*) AS trips, count(DISTINCT a.user_id) AS travellers
FROM messages a JOIN messages b ON a.user_id = b.user_id AND a.seq + 1 = b.seq AND a.zone_id <> b.zone_id
GROUP BY ALL"""

GEO_ZONE_MART = f"""
WITH {_LOCATED_EVENTS_CTES},
acts AS (
    SELECT date_trunc('month', date)::DATE AS month, date_trunc('week', date)::DATE AS week, zone_id, event_type,
        registers
    FROM (SELECT date, zone_id, event_type, false AS registers FROM placed
          UNION ALL SELECT date, zone_id, NULL, true FROM messages WHERE seq = 1)
),
counts AS (
    SELECT month, week, zone_id, count(*) FILTER (event_type = 'message') AS message,
        count(*) FILTER (event_type = 'reaction') AS reaction,
        count(*) FILTER (event_type = 'subscription') AS subscription, count(*) FILTER (registers) AS users
    FROM acts GROUP BY GROUPING SETS ((month, week, zone_id), (week, zone_id), (month, zone_id))
)
SELECT own.month, own.week, own.zone_id,
    w.message AS week_message, w.reaction AS week_reaction, w.subscription AS week_subscription,
    CASE WHEN own.users > 0 THEN w.users END AS week_user,
    m.message AS month_message, m.reaction AS month_reaction, m.subscription AS month_subscription,
    CASE WHEN own.users > 0 THEN m.users END AS month_user
FROM counts own
JOIN counts w ON w.month IS NULL AND w.week = own.week AND w.zone_id = own.zone_id
JOIN counts m ON m.week IS NULL AND m.month = own.month AND m.zone_id = own.zone_id"""

GEO_FRIEND_RECOMMENDATIONS = f"""
WITH {_LOCATED_EVENTS_CTES},
positions AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY message_ts DESC NULLS LAST, lat DESC, lon DESC, datetime DESC NULLS LAST) = 1
),
followers AS (
    SELECT user_id, channel, lat, lon, zone_id, city, {_local_time_sql(_EVENT_TIME)} AS local_time
    FROM (SELECT DISTINCT "user" AS user_id, subscription_channel AS channel FROM flat) JOIN positions USING (user_id)
)
SELECT DISTINCT a.user_id AS user_left, b.user_id AS user_right, TIMESTAMP '2022-06-01' AS processed_dttm,
    a.zone_id, a.city, a.local_time
FROM followers a JOIN followers b ON a.channel = b.channel AND a.user_id < b.user_id
WHERE {_haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 1
    AND NOT EXISTS (SELECT 1 FROM flat WHERE message_from = a.user_id AND message_to = b.user_id)
    AND NOT EXISTS (SELECT 1 FROM flat WHERE message_from = b.user_id AND message_to = a.user_id)"""

GEO_DAILY_RUN = " UNION ALL ".join(
    f"""SELECT '{mart}' AS mart, DATE '2022-06-01' AS run_date, count(*) AS row_count,
        count(DISTINCT {key}) AS distinct_ids FROM ({query})"""
    for mart, key, query in (
        ("users", "user_id", GEO_USER_MART),
        ("zones", "zone_id", GEO_ZONE_MART),
        ("friends", "user_left", GEO_FRIEND_RECOMMENDATIONS),
    )
)

GEO_CONTACT_EDGES = """
WITH letters AS (
    SELECT event.message_from AS sender, event.message_to AS receiver, date FROM geo_events
    WHERE event_type = 'message' AND sender <> receiver
)
SELECT user_id, contact_id, count(*) FILTER (outgoing) AS sent, count(*) FILTER (NOT outgoing) AS received,
    max(date) AS last_date
FROM (SELECT sender AS user_id, receiver AS contact_id, true AS outgoing, date FROM letters
      UNION ALL SELECT receiver, sender, false, date FROM letters)
GROUP BY ALL"""

GEO_CONTACT_CIRCLES = f"""
WITH RECURSIVE mutual AS (SELECT * FROM ({GEO_CONTACT_EDGES}) WHERE sent > 0 AND received > 0),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM mutual GROUP BY user_id HAVING user_id < min(contact_id)
    UNION SELECT origin, contact_id FROM reached JOIN mutual USING (user_id)
),
circles AS (SELECT user_id, min(origin) AS circle_id FROM reached GROUP BY user_id)
SELECT user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size, mutual_contacts
FROM circles JOIN (SELECT user_id, count(*) AS mutual_contacts FROM mutual GROUP BY user_id) USING (user_id)"""

GEO_ACTIVITY_HOTSPOTS = """
WITH RECURSIVE dense AS (
    SELECT floor(lat * 100)::INT AS cell_y, (floor(lon * 100)::INT + 36000) % 36000 AS cell_x, count(*) AS cell_events
    FROM geo_events WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL HAVING count(*) >= 20
),
reached(hotspot_y, hotspot_x, cell_y, cell_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dense
    UNION SELECT hotspot_y, hotspot_x, d.cell_y, d.cell_x
    FROM reached r JOIN dense d ON abs(r.cell_y - d.cell_y) <= 1 AND abs(r.cell_x - d.cell_x) IN (0, 1, 35999)
),
named AS (
    SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY hotspot_y, hotspot_x) = 1
)
SELECT cell_y, cell_x, cell_events, hotspot_y, hotspot_x, count(*) OVER hotspot AS hotspot_cells,
    sum(cell_events) OVER hotspot::BIGINT AS hotspot_events
FROM named JOIN dense USING (cell_y, cell_x) WINDOW hotspot AS (PARTITION BY hotspot_y, hotspot_x)"""

GEO_ZONE_ACTIVITY = f"""
WITH {_LOCATED_EVENTS_CTES}
SELECT date_trunc('week', date)::DATE AS week, zone_id, count(*) FILTER (event_type = 'message') AS messages,
    count(*) FILTER (event_type = 'reaction') AS reactions,
    count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM placed WHERE event_type IN ('message', 'reaction', 'subscription') GROUP BY ALL"""

GEO_USER_LOCATIONS = f"""
WITH {_LOCATED_EVENTS_CTES}
SELECT user_id, message_ts, lat, lon, zone_id, city, {_local_time_sql("message_ts")} AS local_time
FROM messages WHERE message_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY message_ts DESC, lat DESC, lon DESC) = 1"""

# Exact baselines used to measure the error of the two approximate jobs.
EXACT_ZONE_AUDIENCE = f"""
WITH {_LOCATED_EVENTS_CTES}
SELECT period_name, date_trunc(period_name, date)::DATE AS period_start, zone_id, count(*) AS event_count,
    count(DISTINCT coalesce(message_from, reaction_from, "user")) AS active_users
FROM placed, (VALUES ('week'), ('month')) periods(period_name)
WHERE coalesce(message_from, reaction_from, "user") IS NOT NULL GROUP BY ALL"""

EXACT_WEEKLY_SENDERS = """
SELECT date_trunc('week', date)::DATE AS week, event.message_from AS user_id, count(*) AS messages,
    sum(count(*)) OVER (PARTITION BY week)::BIGINT AS week_messages
FROM geo_events WHERE event_type = 'message' AND user_id IS NOT NULL GROUP BY week, user_id"""
