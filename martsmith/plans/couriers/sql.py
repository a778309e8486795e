"""DuckDB reference queries for the courier jobs. Surrogate ids are omitted because their values are not fixed."""

from martsmith.plans.settlement.sql import (
    CURRENT_DOCUMENTS_CTE,
    parse_json_timestamp_sql,
)

_RECORDS = """
records AS (
    SELECT endpoint, page_no, unnest(listed) AS record, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS listed FROM courier_pages)
)"""

COURIER_DIMENSION = f"""
WITH {_RECORDS}
SELECT record ->> '_id' AS courier_id, record ->> 'name' AS courier_name
FROM records WHERE endpoint = 'couriers' AND courier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY page_no DESC, place DESC) = 1"""

DELIVERY_FACTS = f"""
WITH {_RECORDS}
SELECT record ->> 'delivery_id' AS delivery_id, record ->> 'order_id' AS order_id,
    record ->> 'courier_id' AS courier_id, record ->> 'address' AS address,
    {parse_json_timestamp_sql("record ->> 'order_ts'")} AS order_ts, {parse_json_timestamp_sql("record ->> 'delivery_ts'")} AS delivery_ts,
    try_cast(record ->> 'rate' AS INT) AS rate, try_cast(record ->> 'sum' AS DECIMAL(14,2)) AS order_sum,
    try_cast(record ->> 'tip_sum' AS DECIMAL(14,2)) AS tip_sum
FROM records
WHERE endpoint = 'deliveries' AND delivery_id IS NOT NULL AND order_id IS NOT NULL AND courier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY page_no DESC, place DESC) = 1"""

COURIER_LEDGER = f"""
WITH couriers AS ({COURIER_DIMENSION}),
rated AS (
    SELECT *, year(delivery_ts)::INT AS settlement_year, month(delivery_ts)::INT AS settlement_month,
        avg(rate) OVER (PARTITION BY courier_id, settlement_year, settlement_month) AS mean
    FROM ({DELIVERY_FACTS}) WHERE delivery_ts IS NOT NULL
)
SELECT courier_id, courier_name, settlement_year, settlement_month, count(*) AS orders_count,
    sum(order_sum)::DECIMAL(18,2) AS orders_total_sum,
    (((200 * sum(rate) + count(rate)) // nullif(2 * count(rate), 0))::BIGINT * 0.01)::DECIMAL(14,2) AS rate_avg,
    (orders_total_sum * 0.25)::DECIMAL(20,4) AS order_processing_fee,
    sum(CASE WHEN mean < 4 THEN greatest(order_sum * 0.05, 100) WHEN mean < 4.5 THEN greatest(order_sum * 0.07, 150)
        WHEN mean < 4.9 THEN greatest(order_sum * 0.08, 175) WHEN mean >= 4.9 THEN greatest(order_sum * 0.10, 200)
        END)::DECIMAL(20,4) AS courier_order_sum,
    sum(tip_sum)::DECIMAL(18,2) AS courier_tips_sum,
    (courier_order_sum + courier_tips_sum * 0.95)::DECIMAL(20,4) AS courier_reward_sum
FROM rated LEFT JOIN couriers USING (courier_id)
GROUP BY courier_id, courier_name, settlement_year, settlement_month"""

DELIVERY_ORDER_RECONCILIATION = f"""
WITH {CURRENT_DOCUMENTS_CTE},
orders AS (
    SELECT object_id, doc ->> 'final_status' AS order_status, try_cast(doc ->> 'cost' AS DECIMAL(14,2)) AS order_cost
    FROM current_documents WHERE collection_name = 'orders'
),
compared AS (
    SELECT coalesce(order_id, object_id) AS id, object_id, order_status, order_cost, count(delivery_id) AS deliveries,
        sum(order_sum)::DECIMAL(18,2) AS delivered_sum
    FROM ({DELIVERY_FACTS}) FULL JOIN orders ON order_id = object_id GROUP BY ALL
)
SELECT id AS order_id,
    CASE WHEN object_id IS NULL THEN 'unknown_order'
        WHEN order_status = 'CLOSED' AND deliveries = 0 THEN 'not_delivered'
        WHEN deliveries > 0 AND order_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
        WHEN deliveries > 1 THEN 'delivered_twice' WHEN delivered_sum <> order_cost THEN 'amount_differs'
    END AS finding,
    order_status, order_cost, deliveries, delivered_sum
FROM compared WHERE finding IS NOT NULL"""
