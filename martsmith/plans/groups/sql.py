"""DuckDB reference queries for the group jobs. Hash keys are omitted because their exact values are unspecified."""

_USABLE = """
SELECT *, TIMESTAMP '2022-06-01' AS load_dt, 'S3' AS load_src FROM group_log
WHERE user_id IS NOT NULL AND group_id IN (SELECT group_id FROM group_log WHERE event = 'create')"""

_COMPLETE = "group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL"

GROUP_VAULT_HUBS = """
SELECT *, TIMESTAMP '2022-06-01' AS load_dt, 'S3' AS load_src FROM (
    SELECT 'h_groups' AS hub, group_id AS business_key, min(datetime) AS registration_dt
    FROM group_log WHERE event = 'create' GROUP BY group_id
    UNION SELECT 'h_users', user_id, NULL FROM group_log)
WHERE business_key IS NOT NULL"""

GROUP_ACTIVITY_LINK = (
    f"SELECT DISTINCT user_id, group_id, load_dt, load_src FROM ({_USABLE})"
)

GROUP_AUTH_HISTORY = f"""
SELECT user_id, group_id, user_id_from, event, datetime AS event_dt, load_dt, load_src FROM ({_USABLE})"""

GROUP_LOG_TIERED_LAYOUT = """
WITH tiered AS (
    SELECT *, CASE WHEN datetime IS NULL THEN 'undated' WHEN datetime < '2021-01-01' THEN 'year'
        WHEN datetime < '2022-03-01' THEN 'month' ELSE 'day' END AS tier
    FROM group_log
)
SELECT tier, date_trunc(nullif(tier, 'undated'), datetime)::DATE AS period_start, count(*) AS row_count,
    count(DISTINCT group_id) AS group_count
FROM tiered GROUP BY ALL"""

GROUP_CONVERSION = """
WITH oldest AS (
    SELECT group_id, min(datetime) AS registration_dt FROM group_log
    WHERE event = 'create' AND group_id IS NOT NULL AND datetime IS NOT NULL
    GROUP BY group_id ORDER BY registration_dt, group_id LIMIT 10
),
added AS (SELECT group_id, count(DISTINCT user_id) AS users FROM group_log WHERE event = 'add' GROUP BY group_id),
writers AS (
    SELECT event.message_group AS group_id, count(DISTINCT event.message_from) AS users
    FROM geo_events WHERE event_type = 'message' GROUP BY ALL
)
SELECT group_id, registration_dt, added.users AS cnt_added_users, writers.users AS cnt_users_in_group_with_messages,
    writers.users / added.users AS group_conversion
FROM oldest JOIN added USING (group_id) LEFT JOIN writers USING (group_id) WHERE added.users > 0"""

GROUP_MEMBER_CONVERSION = f"""
WITH joiners AS (
    SELECT group_id, user_id, min(datetime) AS joined_at FROM group_log WHERE event = 'add' AND {_COMPLETE} GROUP BY ALL
),
waits AS (
    SELECT group_id, (
        SELECT epoch_us(min(event.message_ts)) FROM geo_events
        WHERE event_type = 'message' AND event.message_group = group_id AND event.message_from = user_id
            AND event.message_ts >= joined_at) - epoch_us(joined_at) AS microseconds
    FROM joiners
)
SELECT group_id, count(*) AS joiners, count(microseconds) AS converted, count(microseconds) / count(*) AS conversion,
    avg(microseconds) / 3600e6 AS mean_hours_to_write
FROM waits GROUP BY group_id"""

GROUP_MEMBERSHIP_DAILY = f"""
WITH changes AS (
    SELECT group_id, datetime::DATE AS day, (event <> 'leave')::INT - lag((event <> 'leave')::INT, 1, 0)
        OVER (PARTITION BY group_id, user_id ORDER BY datetime, event = 'leave') AS change
    FROM group_log WHERE event IN ('create', 'add', 'leave') AND {_COMPLETE}
)
SELECT group_id, day, count(*) FILTER (change = 1) AS joins, count(*) FILTER (change = -1) AS departures,
    sum(sum(change)) OVER (PARTITION BY group_id ORDER BY day)::BIGINT AS members
FROM changes GROUP BY group_id, day"""

GROUP_INVITE_CHAINS = f"""
WITH RECURSIVE members AS (
    SELECT group_id, user_id, user_id_from AS invited_by FROM group_log WHERE event IN ('create', 'add') AND {_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY group_id, user_id ORDER BY datetime, user_id_from NULLS FIRST) = 1
),
chains(group_id, user_id, root_user_id, depth) AS (
    SELECT group_id, user_id, user_id, 0 FROM members m
    WHERE NOT EXISTS (SELECT 1 FROM members WHERE group_id = m.group_id AND user_id = m.invited_by)
    UNION ALL SELECT m.group_id, m.user_id, root_user_id, depth + 1
    FROM chains c JOIN members m ON m.group_id = c.group_id AND m.invited_by = c.user_id
)
SELECT * FROM members LEFT JOIN chains USING (group_id, user_id)"""
