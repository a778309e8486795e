"""Hourly order counts and revenue per restaurant, updated incrementally whenever an order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.times import truncate_to_hour
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import merge_additive, upsert
from martsmith.plans.orders.messages import RAW_ORDER_FORMAT
from martsmith.sources.scratch import materialize, materialize_if_needed
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.formats import get_valid_messages
from martsmith.streaming.runner import MicroBatch, StreamOptions, run_stream
from martsmith.streaming.topics import MessageSource

HOURLY_METRICS_TABLE = "orders/restaurant_hourly"

# These columns determine an order's latest version, so a replayed stale message never overwrites a newer one.
VERSION_COLUMNS = ["sent_dttm", "msg_offset"]


def start_hourly_metrics_stream(
    source: MessageSource,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that updates `HOURLY_METRICS_TABLE` from valid order messages."""
    return run_stream(
        source.stream(warehouse.spark, options),
        _update_hourly_metrics,
        warehouse,
        HOURLY_METRICS_TABLE,
        options,
    )


def _update_hourly_metrics(batch: MicroBatch) -> None:
    """Retract the previous contribution of each order in the batch and add its current contribution.

    The metrics are committed before the order state, so a replayed batch computes the same deltas.
    They are applied only if the metrics table has no commit marker for that batch.
    """
    metrics_table = batch.warehouse.table(HOURLY_METRICS_TABLE)
    state_table = batch.warehouse.table(f"{HOURLY_METRICS_TABLE}_orders")
    messages = get_valid_messages(RAW_ORDER_FORMAT.read(batch.rows)).selectExpr(
        "order_id",
        *VERSION_COLUMNS,
        "restaurant_id",
        f"{truncate_to_hour('order_dt')} AS order_hour",
        "status",
        "cost",
    )
    updates = materialize(
        latest_per_key(messages, ["order_id"], VERSION_COLUMNS), "orders"
    )
    if not batch.is_in(metrics_table):
        deltas = _build_metric_deltas(updates, 1)
        if state_table.exists:
            previous_orders = materialize_if_needed(
                state_table.read().join(updates, "order_id", "left_semi"),
                "orders-before",
            )
            current_orders = latest_per_key(
                previous_orders.unionByName(updates), ["order_id"], VERSION_COLUMNS
            )
            deltas = _build_metric_deltas(current_orders, 1).unionByName(
                _build_metric_deltas(previous_orders, -1)
            )
        merge_additive(
            metrics_table, deltas, ["order_hour", "restaurant_id"], batch.receipt
        )
    upsert(state_table, updates, ["order_id"], VERSION_COLUMNS)


def _build_metric_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.selectExpr(
        "restaurant_id",
        "order_hour",
        f"{sign}L AS order_count",
        f"if(status = 'CLOSED', {sign}L, 0) AS closed_count",
        f"if(status = 'CANCELLED', {sign}L, 0) AS cancelled_count",
        f"cast(if(status = 'CLOSED', {sign} * cost, 0) AS decimal(29,5)) AS closed_cost",
    )
