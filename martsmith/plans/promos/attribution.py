"""Attribute closed orders to the campaigns that were active at their restaurant at order time.

Either side can arrive arbitrarily late, so no watermark could bound a stream-stream join's state.
Both sides are persisted to tables instead, and each micro-batch is joined against the full history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.times import epoch_seconds
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.merge import filter_new_keys, insert_absent
from martsmith.operators.periods import join_covering_periods
from martsmith.operators.skew import lookup_join
from martsmith.parallel import run_concurrently
from martsmith.plans.orders.messages import RAW_ORDER_FORMAT
from martsmith.plans.promos.campaigns import CAMPAIGN_FORMAT
from martsmith.sources.scratch import materialize, materialize_if_needed
from martsmith.sources.table import Table
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.formats import get_valid_messages
from martsmith.streaming.runner import MicroBatch, StreamOptions, run_stream
from martsmith.streaming.topics import MessageSource

ATTRIBUTED_ORDERS_TABLE = "promos/attributed_orders"
ATTRIBUTION_KEYS = ["adv_campaign_id", "order_id", "restaurant_id", "user_id"]


def attribute_orders(
    orders: MessageSource,
    promos: MessageSource,
    subscribers: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Update `ATTRIBUTED_ORDERS_TABLE` from both topics, flagging whether each order's user is ``subscribed``."""
    order_messages = with_columns(
        orders.stream(warehouse.spark, options), is_order="true"
    )
    messages = order_messages.union(
        with_columns(promos.stream(warehouse.spark, options), is_order="false")
    )
    return run_stream(
        messages,
        partial(_attribute_batch, subscribers=subscribers),
        warehouse,
        ATTRIBUTED_ORDERS_TABLE,
        options,
    )


def _attribute_batch(batch: MicroBatch, subscribers: DataFrame) -> None:
    spark = batch.warehouse.spark
    orders = batch.warehouse.table("promos/closed_orders")
    campaigns = batch.warehouse.table("promos/campaigns")
    new_orders, new_campaigns = run_concurrently(
        spark,
        lambda: _get_new_orders(batch.rows.where("is_order"), orders, subscribers),
        lambda: _get_new_campaigns(batch.rows.where("NOT is_order"), campaigns),
    )
    matches = _join_orders_to_campaigns(
        new_orders,
        (
            new_campaigns.unionByName(campaigns.read())
            if campaigns.exists
            else new_campaigns
        ),
    )
    if orders.exists:
        matches = matches.unionByName(
            _join_orders_to_campaigns(orders.read(), new_campaigns)
        )
    # Write matches first: stored orders and campaigns no longer count as new, so a retried batch would skip them.
    insert_absent(
        batch.warehouse.table(ATTRIBUTED_ORDERS_TABLE),
        aggregate_by(matches, ATTRIBUTION_KEYS, subscribed="any(subscribed)"),
        ATTRIBUTION_KEYS,
    )
    run_concurrently(
        spark,
        lambda: orders.append(new_orders),
        lambda: campaigns.append(new_campaigns),
    )


def _get_new_orders(
    messages: DataFrame, state_table: Table, subscribers: DataFrame
) -> DataFrame:
    closed_orders = get_valid_messages(RAW_ORDER_FORMAT.read(messages)).where(
        "status = 'CLOSED'"
    )
    orders = closed_orders.selectExpr(
        "order_id", "restaurant_id", "user_id", f"{epoch_seconds('order_dt')} AS second"
    )
    orders = materialize_if_needed(orders.distinct(), "closed-orders")
    subscriptions = subscribers.selectExpr(
        "restaurant_id", "client_id AS user_id", "true AS subscribed"
    ).distinct()
    new_orders = filter_new_keys(state_table, orders, orders.columns)
    flagged_orders = lookup_join(
        new_orders,
        subscriptions,
        ["restaurant_id", "user_id"],
        "left",
        counted_in=orders,
    )
    return materialize(flagged_orders.fillna(False, ["subscribed"]), "new-orders")


def _get_new_campaigns(messages: DataFrame, state_table: Table) -> DataFrame:
    """Return new campaigns, converting their exclusive start and end times to inclusive bounds in epoch seconds."""
    campaigns = get_valid_messages(CAMPAIGN_FORMAT.read(messages)).where(
        "adv_campaign_datetime_start < adv_campaign_datetime_end"
    )
    periods = campaigns.selectExpr(
        "adv_campaign_id",
        "restaurant_id",
        "adv_campaign_datetime_start + 1 AS first_second",
        "adv_campaign_datetime_end - 1 AS last_second",
    )
    periods = materialize_if_needed(periods.distinct(), "campaigns")
    return materialize(
        filter_new_keys(state_table, periods, periods.columns), "new-campaigns"
    )


def _join_orders_to_campaigns(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    matches = join_covering_periods(
        orders, campaigns, ["restaurant_id"], "second", "first_second", "last_second"
    )
    return matches.select(*ATTRIBUTION_KEYS, "subscribed")
