"""DuckDB reference queries for the customer scoring jobs."""

ORDERS_LATEST_STATUS = """
SELECT shop_orders.*, status_id AS status FROM shop_orders LEFT JOIN (
    SELECT * FROM order_status_log WHERE dttm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dttm DESC, id DESC) = 1
) USING (order_id)"""


def _scores_sql(order_by_prefix: str) -> str:
    return ", ".join(
        f"""ceil(row_number() OVER (ORDER BY {order_by_prefix} {metric}, user_id) / ceil(count(*) OVER () / 5))::SMALLINT
            AS {name}"""
        for name, metric in (
            ("recency", "last_order_ts"),
            ("frequency", "order_count"),
            ("monetary", "total_cost"),
        )
    )


_CUSTOMER_TOTALS_COLUMNS = "user_id, max(order_ts) AS last_order_ts, count(*) AS order_count, sum(cost)::DECIMAL(29,5) AS total_cost"

RFM_SEGMENTS = f"""
SELECT user_id, {_scores_sql("label NULLS LAST,")} FROM (
    SELECT {_CUSTOMER_TOTALS_COLUMNS}, max(CASE status WHEN 1 THEN 'open' WHEN 2 THEN 'cooking' WHEN 3 THEN 'delivering'
        WHEN 4 THEN 'closed' WHEN 5 THEN 'cancelled' END) AS label
    FROM ({ORDERS_LATEST_STATUS}) WHERE year(order_ts) >= 2021 GROUP BY user_id)"""

CLOSED_ORDER_TOTALS = f"""
SELECT {_CUSTOMER_TOTALS_COLUMNS} FROM ({ORDERS_LATEST_STATUS}) WHERE year(order_ts) >= 2021 AND status = 4 GROUP BY user_id"""

RFM_SEGMENTS_CLOSED = f"SELECT *, {_scores_sql('')} FROM ({CLOSED_ORDER_TOTALS})"

CUSTOMER_SPEND_RANK = """
SELECT *, row_number() OVER down AS spend_rank, sum(total_cost) OVER down AS running_cost,
    running_cost::DOUBLE / nullif(sum(total_cost) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT user_id, sum(cost)::DECIMAL(29,5) AS total_cost FROM shop_orders GROUP BY user_id)
WINDOW down AS (ORDER BY total_cost DESC, user_id)"""

_ORDER_VIOLATION_RULES = {
    "null_amount": "payment IS NULL OR bonus_payment IS NULL",
    "negative_amount": "cost < 0 OR payment < 0 OR bonus_payment < 0",
    "cost_mismatch": "cost <> payment + bonus_payment",
    "no_log": "NOT EXISTS (SELECT 1 FROM order_status_log WHERE order_id = t.order_id)",
}
_STATUS_LOG_VIOLATION_RULES = {
    "unknown_order": "NOT EXISTS (SELECT 1 FROM shop_orders WHERE order_id = t.order_id)",
    "unknown_status": "coalesce(status_id, 0) NOT BETWEEN 1 AND 5",
    "null_time": "dttm IS NULL",
    "repeated_change": """EXISTS (SELECT 1 FROM order_status_log
        WHERE id < t.id AND order_id = t.order_id AND status_id = t.status_id AND dttm = t.dttm)""",
}

SHOP_ORDERS_AUDIT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, {id_column} AS row_id FROM {table} t WHERE {condition}"
    for table, id_column, rules in (
        ("shop_orders", "order_id", _ORDER_VIOLATION_RULES),
        ("order_status_log", "id", _STATUS_LOG_VIOLATION_RULES),
    )
    for rule, condition in rules.items()
)
