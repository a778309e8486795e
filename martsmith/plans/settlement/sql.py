"""Expected results of the settlement jobs, in DuckDB SQL. Surrogate keys are excluded, as their values are not fixed."""


def parse_json_timestamp_sql(expr: str) -> str:
    return f"try_strptime({expr}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])"


def _current_documents_sql(predicate: str) -> str:
    return f"""
    current_documents AS (
        SELECT *, try_cast(object_value AS JSON) AS doc FROM source_documents WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY collection_name, object_id ORDER BY update_ts DESC, change_id DESC) = 1
    ),
    users AS (
        SELECT object_id AS user_id, doc ->> 'name' AS user_name, doc ->> 'login' AS user_login
        FROM current_documents WHERE collection_name = 'users'
    ),
    restaurants AS (
        SELECT object_id AS restaurant_id, doc ->> 'name' AS restaurant_name, update_ts, doc -> '$.menu[*]' AS menu
        FROM current_documents WHERE collection_name = 'restaurants'
    ),
    dishes AS ({_menu_items_sql("restaurants")})"""


def _menu_items_sql(menu_table: str) -> str:
    return f"""
    SELECT *, entry ->> '_id' AS product_id, entry ->> 'name' AS product_name, entry ->> 'price' AS price,
        entry ->> 'category' AS category
    FROM (SELECT * EXCLUDE (menu), unnest(menu) AS entry, generate_subscripts(menu, 1) AS place FROM {menu_table})
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, update_ts, product_id ORDER BY place) = 1"""


def _sales(cutoff: str | None = None) -> str:
    return f"""{_current_documents_sql(f"update_ts < '{cutoff}'" if cutoff else "true")},
    placed AS (
        SELECT object_id AS order_key, doc ->> 'final_status' AS order_status,
            {parse_json_timestamp_sql("doc ->> 'date'")} AS order_ts, doc ->> '$.user.id' AS user_id,
            doc ->> '$.restaurant.id' AS restaurant_id
        FROM current_documents WHERE collection_name = 'orders' AND order_ts IS NOT NULL
    ),
    known_orders AS (SELECT * FROM placed SEMI JOIN users USING (user_id) SEMI JOIN restaurants USING (restaurant_id)),
    lines AS (
        SELECT id AS event_id, line_no, order_key, line ->> 'product_id' AS product_id,
            try_cast(line ->> 'quantity' AS INT) AS quantity, try_cast(line ->> 'price' AS DECIMAL(14,2)) AS price,
            try_cast(line ->> 'product_cost' AS DECIMAL(14,2)) AS total_sum,
            try_cast(line ->> 'bonus_payment' AS DECIMAL(14,2)) AS bonus_payment,
            try_cast(line ->> 'bonus_grant' AS DECIMAL(14,2)) AS bonus_grant
        FROM (
            SELECT id, sale ->> 'order_id' AS order_key, unnest(payments) AS line,
                generate_subscripts(payments, 1)::INT AS line_no
            FROM (SELECT *, try_cast(event_value AS JSON) AS sale, sale -> '$.product_payments[*]' AS payments
                  FROM bonus_outbox)
            WHERE event_type = 'bonus_transaction' AND {f"event_ts < '{cutoff}'" if cutoff else "true"})
    ),
    known_lines AS (SELECT * FROM lines SEMI JOIN known_orders USING (order_key) SEMI JOIN dishes USING (product_id))"""


def _report_sql(cutoff: str | None = None) -> str:
    return f"""
    WITH {_sales(cutoff)}
    SELECT restaurant_id, restaurant_name, order_ts::DATE AS settlement_date, count(DISTINCT order_key) AS orders_count,
        sum(total_sum)::DECIMAL(18,2) AS orders_total_sum,
        sum(bonus_payment)::DECIMAL(18,2) AS orders_bonus_payment_sum,
        sum(bonus_grant)::DECIMAL(18,2) AS orders_bonus_granted_sum,
        (orders_total_sum * 0.25)::DECIMAL(20,4) AS order_processing_fee,
        (orders_total_sum * 0.75 - orders_bonus_payment_sum)::DECIMAL(20,4) AS restaurant_reward_sum
    FROM known_lines JOIN known_orders USING (order_key) JOIN restaurants USING (restaurant_id)
    WHERE order_status = 'CLOSED' GROUP BY restaurant_id, restaurant_name, settlement_date"""


CURRENT_DOCUMENTS_CTE = _current_documents_sql("true")

_MENU_VERSIONS_CTE = f"""
menu_versions AS (
    SELECT object_id AS restaurant_id, update_ts, try_cast(object_value AS JSON) -> '$.menu[*]' AS menu,
        row_number() OVER versions AS version_no, lead(update_ts) OVER versions AS replaced_at
    FROM (SELECT * FROM source_documents WHERE collection_name = 'restaurants'
          QUALIFY change_id = max(change_id) OVER (PARTITION BY object_id, update_ts))
    WINDOW versions AS (PARTITION BY object_id ORDER BY update_ts)
),
listings AS ({_menu_items_sql("menu_versions")})"""

OUTBOX_STAGING = (
    "SELECT *, max(id) OVER () AS last_loaded_id FROM bonus_outbox WHERE id > -1"
)

DOCUMENTS_STAGING = f"""
WITH {_current_documents_sql("update_ts > '2022-01-01'")}
SELECT collection_name, object_id, change_id, update_ts, object_value,
    max(update_ts) OVER (PARTITION BY collection_name) AS last_loaded_ts
FROM current_documents"""

DOCUMENTS_NEXT_BATCH = """
SELECT *, max(update_ts) OVER (PARTITION BY batch_limit, collection_name) AS next_saved_ts FROM (
    SELECT batch_limit, collection_name, change_id, object_id, update_ts
    FROM source_documents, (VALUES (10000), (100)) limits(batch_limit) WHERE update_ts > '2022-01-01'
    QUALIFY rank() OVER (PARTITION BY batch_limit, collection_name ORDER BY update_ts) <= batch_limit)"""

DDS_USERS = f"WITH {CURRENT_DOCUMENTS_CTE} SELECT * FROM users"

DDS_RESTAURANTS = f"""
WITH {CURRENT_DOCUMENTS_CTE}
SELECT restaurant_id, restaurant_name, update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to FROM restaurants"""

DDS_PRODUCTS = f"""
WITH {CURRENT_DOCUMENTS_CTE}
SELECT restaurant_id, product_id, product_name, try_cast(price AS DECIMAL(14,5)) AS product_price,
    update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM dishes"""

DDS_TIMESTAMPS = f"""
WITH {_sales()}
SELECT DISTINCT date_trunc('second', order_ts) AS ts, year(ts)::INT AS year, month(ts)::INT AS month,
    day(ts)::INT AS day, ts::DATE AS date, strftime(ts, '%H:%M:%S') AS time
FROM placed"""

DDS_ORDERS = f"WITH {_sales()} SELECT * FROM known_orders"

DDS_PRODUCT_SALES = f"""
WITH {_sales()},
ever_listed AS (
    SELECT unnest(try_cast(object_value AS JSON) ->> '$.menu[*]._id') AS product_id
    FROM source_documents WHERE collection_name = 'restaurants'
)
SELECT * FROM lines SEMI JOIN known_orders USING (order_key) SEMI JOIN ever_listed USING (product_id)"""

DDS_PRODUCT_HISTORY = f"""
WITH {_MENU_VERSIONS_CTE}
SELECT restaurant_id, product_id, product_name, product_price, min(update_ts) AS active_from,
    max(coalesce(replaced_at, TIMESTAMP '2099-12-31')) AS active_to
FROM (
    SELECT *, try_cast(price AS DECIMAL(14,5)) AS product_price, version_no - row_number() OVER (
        PARTITION BY restaurant_id, product_id, product_name, product_price ORDER BY version_no) AS run
    FROM listings)
GROUP BY restaurant_id, product_id, product_name, product_price, run"""

SALES_AT_MENU_PRICE = f"""
WITH {_sales()}, {_MENU_VERSIONS_CTE}
SELECT event_id, line_no, o.restaurant_id, l.product_id, order_ts, l.price AS charged_price,
    try_cast(m.price AS DECIMAL(14,2)) AS menu_price, (l.price - menu_price)::DECIMAL(14,2) AS price_gap
FROM lines l JOIN placed o USING (order_key)
LEFT JOIN listings m ON m.restaurant_id = o.restaurant_id AND m.product_id = l.product_id
    AND m.update_ts <= order_ts AND order_ts < coalesce(replaced_at, TIMESTAMP 'infinity')
WHERE o.restaurant_id IS NOT NULL"""

BONUS_USER_ACCOUNTS = f"""
WITH {_sales()},
sums AS (SELECT event_id AS id, sum(bonus_grant) AS granted, sum(bonus_payment) AS spent FROM lines GROUP BY ALL)
SELECT event ->> 'user_id' AS user_id,
    arg_max(try_cast(event ->> 'balance' AS DECIMAL(14,2)), id) FILTER (event_type = 'user_balance') AS balance,
    arg_max(try_cast(event ->> 'rank_id' AS INT), id) FILTER (event_type = 'user_rank') AS rank_id,
    count(*) FILTER (event_type = 'bonus_transaction') AS transactions,
    coalesce(sum(granted), 0)::DECIMAL(18,2) AS bonus_granted, coalesce(sum(spent), 0)::DECIMAL(18,2) AS bonus_spent
FROM (SELECT *, try_cast(event_value AS JSON) AS event FROM bonus_outbox) LEFT JOIN sums USING (id)
WHERE user_id IS NOT NULL AND event_type IN ('bonus_transaction', 'user_balance', 'user_rank') GROUP BY ALL"""

SETTLEMENT_REPORT = _report_sql()

SETTLEMENT_LATE_CORRECTIONS = f"""
WITH early AS ({_report_sql("2022-04-01")}), final AS ({_report_sql()}),
same AS (SELECT * EXCLUDE (restaurant_name) FROM early INTERSECT SELECT * EXCLUDE (restaurant_name) FROM final)
SELECT *, 'stale' AS merge_action FROM early ANTI JOIN final USING (restaurant_id, settlement_date)
UNION ALL SELECT *, 'inserted' FROM final ANTI JOIN early USING (restaurant_id, settlement_date)
UNION ALL SELECT final.* REPLACE (early.restaurant_name AS restaurant_name),
    CASE WHEN same.orders_count IS NULL THEN 'updated' ELSE 'unchanged' END
FROM final JOIN early USING (restaurant_id, settlement_date) LEFT JOIN same USING (restaurant_id, settlement_date)"""
