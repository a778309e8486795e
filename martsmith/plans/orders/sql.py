"""DuckDB reference queries for the order jobs, computed in one batch over the whole topic."""

from martsmith.plans.settlement.sql import (
    CURRENT_DOCUMENTS_CTE,
    parse_json_timestamp_sql,
)


def _uuid_sql(expr: str) -> str:
    digest = f"sha1(unhex('7f288a2e0ad040398e596c9838d87307') || encode({expr}))"
    variant = f"'89ab'[('0x' || {digest}[17])::INT % 4 + 1]"
    return f"({digest}[1:12] || '5' || {digest}[14:16] || {variant} || {digest}[18:32])::UUID::VARCHAR"


VALID_MESSAGES_CTE = f"""
messages AS (
    SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN try_cast(msg_value AS JSON) END AS body
    FROM broker_messages
),
order_fields AS (
    SELECT msg_offset, received_at, try_cast(body ->> 'object_id' AS BIGINT) AS order_id,
        body ->> 'object_type' AS object_type, {parse_json_timestamp_sql("body ->> 'sent_dttm'")} AS sent_dttm,
        {parse_json_timestamp_sql("body ->> '$.payload.date'")} AS order_dt,
        try_cast(body ->> '$.payload.cost' AS DECIMAL(19,5)) AS cost,
        try_cast(body ->> '$.payload.payment' AS DECIMAL(19,5)) AS payment, body ->> '$.payload.final_status' AS status,
        body ->> '$.payload.user.id' AS user_id, body ->> '$.payload.restaurant.id' AS restaurant_id,
        body -> '$.payload.order_items[*]' AS listed
    FROM messages WHERE topic = 'orders'
),
order_items AS (
    SELECT msg_offset, restaurant_id, item_no, item ->> 'id' AS product_id,
        try_cast(item ->> 'price' AS DECIMAL(19,5)) AS item_price, try_cast(item ->> 'quantity' AS INT) AS quantity
    FROM (SELECT *, unnest(listed) AS item, generate_subscripts(listed, 1) AS item_no FROM order_fields)
),
well_formed_orders AS (
    SELECT * FROM (SELECT * FROM order_fields WHERE COLUMNS(*) IS NOT NULL) WHERE msg_offset IN (
        SELECT msg_offset FROM order_items GROUP BY msg_offset
        HAVING count(*) = least(count(product_id), count(item_price), count(quantity)))
),
well_formed_promos AS (
    SELECT * FROM (
        SELECT msg_offset, received_at, body ->> 'restaurant_id' AS restaurant_id,
            body ->> 'adv_campaign_id' AS adv_campaign_id, body ->> 'adv_campaign_content' AS adv_campaign_content,
            body ->> 'adv_campaign_owner' AS adv_campaign_owner,
            body ->> 'adv_campaign_owner_contact' AS adv_campaign_owner_contact,
            try_cast(body ->> 'adv_campaign_datetime_start' AS BIGINT) AS adv_campaign_datetime_start,
            try_cast(body ->> 'adv_campaign_datetime_end' AS BIGINT) AS adv_campaign_datetime_end,
            try_cast(body ->> 'datetime_created' AS BIGINT) AS datetime_created
        FROM messages WHERE topic = 'promos')
    WHERE COLUMNS(*) IS NOT NULL
)"""

_ACCEPTED_ORDERS_CTE = f"""{VALID_MESSAGES_CTE}, {CURRENT_DOCUMENTS_CTE},
named_items AS (
    SELECT msg_offset, item_no, product_id, item_price, quantity, product_name, category
    FROM order_items LEFT JOIN dishes USING (restaurant_id, product_id)
),
checked AS (
    SELECT well_formed_orders.*, user_name, user_login, restaurant_name, CASE
        WHEN cost < 0 OR payment < 0 THEN 'negative_amount'
        WHEN user_name IS NULL THEN 'unknown_user'
        WHEN restaurant_name IS NULL THEN 'unknown_restaurant'
        WHEN msg_offset IN (SELECT msg_offset FROM named_items WHERE product_name IS NULL OR category IS NULL)
            THEN 'unknown_product' END AS objection
    FROM well_formed_orders LEFT JOIN users USING (user_id) LEFT JOIN restaurants USING (restaurant_id)
),
accepted AS (SELECT *, order_id::VARCHAR AS order_key FROM checked WHERE objection IS NULL),
sold AS (SELECT * FROM accepted JOIN named_items USING (msg_offset))"""

_LOAD_METADATA_COLUMNS = (
    "arg_min(received_at, msg_offset) AS load_dt, 'orders-system-kafka' AS load_src"
)

# Excludes the payload, since its JSON formatting can vary.
ORDER_STAGING = f"""
WITH {VALID_MESSAGES_CTE}
SELECT order_id AS object_id, object_type, sent_dttm, msg_offset, status AS final_status, cost
FROM order_fields JOIN messages USING (msg_offset)
WHERE order_id IS NOT NULL AND object_type IS NOT NULL AND sent_dttm IS NOT NULL
    AND json_type(body, 'payload') = 'OBJECT'
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY order_id)"""

ENRICHED_ORDERS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT msg_offset, order_id, order_dt, cost, payment, status, restaurant_id, restaurant_name, user_id, user_name,
    list({{id: product_id, price: item_price, quantity: quantity, name: product_name, category: category}}
        ORDER BY item_no) AS products
FROM sold GROUP BY ALL"""

# Excludes the sent_dttm timestamp.
ORDER_REPORTS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT msg_offset, {_uuid_sql("order_key")} AS object_id, 'order_report' AS object_type,
    strftime(order_dt, '%Y-%m-%d %H:%M:%S') AS order_dt, status, {_uuid_sql("restaurant_id")} AS restaurant_id,
    restaurant_name, {_uuid_sql("user_id")} AS user_id, user_name AS username,
    list({{id: {_uuid_sql("product_id")}, name: product_name, category: {{id: {_uuid_sql("category")}, name: category}}}}
        ORDER BY item_no) AS products
FROM sold GROUP BY ALL"""

VAULT_HUBS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT hub, {_uuid_sql("business_key")} AS hub_pk, business_key,
    arg_min(order_dt, msg_offset) FILTER (hub = 'h_order') AS order_dt, {_LOAD_METADATA_COLUMNS}
FROM sold, LATERAL (VALUES ('h_user', user_id), ('h_restaurant', restaurant_id), ('h_product', product_id),
    ('h_category', category), ('h_order', order_key)) members(hub, business_key)
GROUP BY hub, business_key"""

VAULT_LINKS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT link, {_uuid_sql("a || '#$#' || b")} AS link_pk, {_uuid_sql("a")} AS left_pk, {_uuid_sql("b")} AS right_pk, {_LOAD_METADATA_COLUMNS}
FROM sold, LATERAL (VALUES ('l_order_user', order_key, user_id), ('l_order_product', order_key, product_id),
    ('l_product_restaurant', product_id, restaurant_id), ('l_product_category', product_id, category)) pairs(link, a, b)
GROUP BY link, a, b"""

VAULT_SATELLITES = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT satellite, {_uuid_sql("concat_ws('#$#', parent, attr_1, attr_2)")} AS sat_pk, {_uuid_sql("parent")} AS hub_pk,
    attr_1, attr_2, {_LOAD_METADATA_COLUMNS}
FROM sold, LATERAL (VALUES ('s_order_cost', order_key, cost::VARCHAR, payment::VARCHAR),
    ('s_order_status', order_key, status, NULL), ('s_user_names', user_id, user_name, coalesce(user_login, user_name)),
    ('s_restaurant_names', restaurant_id, restaurant_name, NULL), ('s_product_names', product_id, product_name, NULL)
) contents(satellite, parent, attr_1, attr_2)
GROUP BY satellite, parent, attr_1, attr_2"""

_ORDER_COUNT_SQL = "count(DISTINCT order_id) AS order_cnt FROM sold WHERE status <> 'CANCELLED' GROUP BY ALL"
_CATEGORY_COLUMNS = f"{_uuid_sql('category')} AS category_id, category AS category_name"

USER_PRODUCT_COUNTERS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT {_uuid_sql("user_id")} AS user_id, {_uuid_sql("product_id")} AS product_id,
    arg_max(product_name, msg_offset) AS product_name, {_ORDER_COUNT_SQL}"""

USER_CATEGORY_COUNTERS = f"WITH {_ACCEPTED_ORDERS_CTE} SELECT {_uuid_sql('user_id')} AS user_id, {_CATEGORY_COLUMNS}, {_ORDER_COUNT_SQL}"

RESTAURANT_CATEGORY_COUNTERS = f"""
WITH {_ACCEPTED_ORDERS_CTE} SELECT {_uuid_sql("restaurant_id")} AS restaurant_id, restaurant_name, {_CATEGORY_COLUMNS}, {_ORDER_COUNT_SQL}"""

ORDER_PIPELINE_COUNTS = f"""
WITH outputs(output, order_cnt) AS (
    SELECT 'stg_order_events', NULL FROM ({ORDER_STAGING})
    UNION ALL SELECT unnest(['enriched_orders', 'order_reports']), NULL FROM ({ENRICHED_ORDERS})
    UNION ALL SELECT hub, NULL FROM ({VAULT_HUBS})
    UNION ALL SELECT link, NULL FROM ({VAULT_LINKS})
    UNION ALL SELECT satellite, NULL FROM ({VAULT_SATELLITES})
    UNION ALL SELECT 'user_product_counters', order_cnt FROM ({USER_PRODUCT_COUNTERS})
    UNION ALL SELECT 'user_category_counters', order_cnt FROM ({USER_CATEGORY_COUNTERS})
    UNION ALL SELECT 'restaurant_category_counters', order_cnt FROM ({RESTAURANT_CATEGORY_COUNTERS})
)
SELECT target, count(output) AS row_count,
    CASE WHEN target LIKE '%counters' THEN coalesce(sum(order_cnt), 0)::BIGINT END AS order_cnt_sum
FROM unnest([
    'stg_order_events', 'enriched_orders', 'order_reports', 'h_user', 'h_restaurant', 'h_product', 'h_category',
    'h_order', 'l_order_user', 'l_order_product', 'l_product_restaurant', 'l_product_category', 's_order_cost',
    's_order_status', 's_user_names', 's_restaurant_names', 's_product_names', 'user_product_counters',
    'user_category_counters', 'restaurant_category_counters'
]) targets(target) LEFT JOIN outputs ON target = output GROUP BY target"""

RESTAURANT_HOURLY_ORDERS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT restaurant_id, date_trunc('hour', order_dt) AS order_hour, count(*) AS order_count,
    count(*) FILTER (status = 'CLOSED') AS closed_count, count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    coalesce(sum(cost) FILTER (status = 'CLOSED'), 0)::DECIMAL(29,5) AS closed_cost
FROM (SELECT * FROM well_formed_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_dttm DESC, msg_offset DESC) = 1)
GROUP BY ALL"""

MESSAGE_QUARANTINE = f"""
WITH {_ACCEPTED_ORDERS_CTE},
readable AS (SELECT msg_offset, objection FROM checked UNION ALL SELECT msg_offset, NULL FROM well_formed_promos)
SELECT m.msg_offset, topic,
    CASE WHEN body IS NULL THEN 'invalid_json' WHEN r.msg_offset IS NULL THEN 'incomplete' ELSE objection END AS reason,
    msg_value
FROM messages m LEFT JOIN readable r ON m.msg_offset = r.msg_offset
WHERE topic IN ('orders', 'promos') AND reason IS NOT NULL"""

VAULT_CURRENT_ORDERS = f"""
WITH {_ACCEPTED_ORDERS_CTE},
statuses AS (
    SELECT order_id, status FROM accepted GROUP BY order_id, status
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arg_min(received_at, msg_offset) DESC, status DESC) = 1
),
costs AS (
    SELECT order_id, cost, payment FROM accepted GROUP BY order_id, cost, payment
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY arg_min(received_at, msg_offset) DESC, cost DESC, payment DESC) = 1
),
contents AS (
    SELECT order_id, arg_min(order_dt, msg_offset) AS order_dt, min(user_id) AS user_id,
        count(DISTINCT product_id) AS product_count, count(DISTINCT category) AS category_count
    FROM sold GROUP BY order_id
)
SELECT order_id, order_dt, user_id, status, cost, payment, product_count, category_count
FROM contents JOIN statuses USING (order_id) JOIN costs USING (order_id)"""

RESTAURANT_TOP_PRODUCTS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT restaurant_id, month,
    row_number() OVER (PARTITION BY restaurant_id, month ORDER BY order_cnt DESC, product_id)::INT AS place,
    product_id, product_name, order_cnt
FROM (SELECT restaurant_id, date_trunc('month', order_dt)::DATE AS month, product_id, product_name, {_ORDER_COUNT_SQL})
QUALIFY place <= 3"""

# Ground truth for evaluating recommendations: the products each user ordered before and after the training cutoff.
USER_ORDERED_PRODUCTS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT DISTINCT user_id, product_id, order_dt >= '2022-05-01' AS later
FROM well_formed_orders JOIN order_items USING (msg_offset) WHERE status <> 'CANCELLED'"""
