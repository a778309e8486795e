"""Latest-status lookup and data quality rules for the shop's orders and their status log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.operators.audit import find_violations
from martsmith.operators.latest import latest_per_key
from martsmith.operators.skew import lookup_join, with_group_aggregates

# Maps the log's status codes to their names.
STATUS_NAMES = {1: "open", 2: "cooking", 3: "delivering", 4: "closed", 5: "cancelled"}
CLOSED = 4

ORDER_RULES = {
    "null_amount": "payment IS NULL OR bonus_payment IS NULL",
    "negative_amount": "least(cost, payment, bonus_payment) < 0",
    "cost_mismatch": "cost != payment + bonus_payment",
    "no_log": "logged IS NULL",
}
LOG_RULES = {
    "unknown_order": "ordered IS NULL",
    "unknown_status": f"status_id IS NULL OR status_id NOT IN {tuple(STATUS_NAMES)}",
    "null_time": "dttm IS NULL",
}


def with_latest_status(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Add the ``status`` code from each order's latest timestamped log row, or null. The highest ``id`` breaks ties."""
    latest_statuses = latest_per_key(
        status_log.where("dttm IS NOT NULL"), ["order_id"], ["dttm", "id"]
    )
    return orders.join(
        latest_statuses.selectExpr("order_id", "status_id AS status"),
        "order_id",
        "left",
    )


def violations(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Return ``table_name``, ``rule`` and ``row_id`` for each rule violation in the orders or the status log."""
    logged_order_ids = status_log.selectExpr("order_id", "true AS logged").distinct()
    order_violations = find_violations(
        orders.join(logged_order_ids, "order_id", "left"), "order_id", ORDER_RULES
    )

    known_order_ids = orders.selectExpr("order_id", "true AS ordered")
    log_violations = find_violations(
        lookup_join(status_log, known_order_ids, ["order_id"], "left"), "id", LOG_RULES
    )
    status_changes = with_group_aggregates(
        status_log.dropna(), ["order_id", "status_id", "dttm"], first_id="min(id)"
    )
    log_violations = log_violations.union(
        find_violations(status_changes, "id", {"repeated_change": "id > first_id"})
    )

    order_violations = order_violations.selectExpr("'shop_orders' AS table_name", "*")
    return order_violations.union(
        log_violations.selectExpr("'order_status_log' AS table_name", "*")
    )
