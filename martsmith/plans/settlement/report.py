"""Daily settlement report: the amount owed to each restaurant."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.merge import merge
from martsmith.operators.skew import lookup_join
from martsmith.plans.settlement.documents import (
    filter_collection,
    get_current_documents,
    get_current_orders,
    extract_sales_lines,
)
from martsmith.plans.settlement.snowflake import SnowflakeSchema
from martsmith.sources.folds import MergeSpec
from martsmith.sources.scratch import materialize, materialize_if_needed
from martsmith.sources.table import Table

REPORT_TABLE = "settlement/report"
CORRECTED_REPORT_TABLE = "settlement/corrected_report"
PROCESSING_FEE_RATE = Decimal("0.25")

REPORT_KEYS = ["restaurant_id", "settlement_date"]

# Maps each summed sales line column to its report column.
SUM_COLUMN_ALIASES = {
    "total_sum": "orders_total_sum",
    "bonus_payment": "orders_bonus_payment_sum",
    "bonus_grant": "orders_bonus_granted_sum",
}
METRIC_COLUMNS = (
    "orders_count",
    *SUM_COLUMN_ALIASES.values(),
    "order_processing_fee",
    "restaurant_reward_sum",
)


def compute_daily_settlement(
    lines: DataFrame, orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute closed-order revenue, the processing fee and the payout per restaurant and day.

    Lines are pre-aggregated by order, which reduces the join input and avoids a distinct count of orders.
    """
    order_totals = aggregate_by(
        lines, ["order_key"], **{name: f"sum({name})" for name in SUM_COLUMN_ALIASES}
    )
    closed_orders = with_columns(
        orders.where("order_status = 'CLOSED'"),
        settlement_date="cast(order_ts AS date)",
    )
    sum_exprs = {
        alias: f"cast(sum({name}) AS decimal(18,2))"
        for name, alias in SUM_COLUMN_ALIASES.items()
    }
    daily_totals = aggregate_by(
        order_totals.join(closed_orders, "order_key"),
        REPORT_KEYS,
        orders_count="count(*)",
        **sum_exprs,
    )
    fee_expr = f"orders_total_sum * {PROCESSING_FEE_RATE}"
    daily_totals = with_columns(
        daily_totals,
        order_processing_fee=f"cast({fee_expr} AS decimal(20,4))",
        restaurant_reward_sum=f"cast(orders_total_sum - {fee_expr} - orders_bonus_payment_sum AS decimal(20,4))",
    )
    enriched = daily_totals.join(
        restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id"
    )
    return enriched.select(
        "restaurant_id", "restaurant_name", "settlement_date", *METRIC_COLUMNS
    )


def update_report(report_table: Table, detail_layer: SnowflakeSchema) -> None:
    """Recompute the restaurant-days that changed in ``detail_layer``, setting ``edition`` to the new table version.

    Rows with no remaining closed orders are deleted. The write is skipped if nothing new was loaded.
    """
    checkpoint = detail_layer.mark()
    last_checkpoint = report_table.progress.get("layer")
    if checkpoint == last_checkpoint:
        return
    orders = detail_layer.orders()
    restaurants = detail_layer.restaurants()
    next_version = str(report_table.version + 1)
    if last_checkpoint is None:
        settlements = compute_daily_settlement(
            detail_layer.listed_sales(orders), orders, restaurants
        )
        report_table.replace(
            with_columns(settlements, edition=next_version), {"layer": checkpoint}
        )
        return

    changed_days = detail_layer.days_changed_since(last_checkpoint)
    if checkpoint["restaurants"] != last_checkpoint["restaurants"]:
        current_names = restaurants.selectExpr(
            "restaurant_id", "restaurant_name AS current_name"
        )
        renamed = (
            report_table.read()
            .join(current_names, "restaurant_id")
            .where("NOT restaurant_name <=> current_name")
        )
        changed_days = changed_days.unionByName(renamed.select(REPORT_KEYS))
    changed_days = materialize(changed_days.distinct(), "changed-days")
    orders_with_date = with_columns(orders, settlement_date="cast(order_ts AS date)")
    orders = materialize(
        lookup_join(orders_with_date, changed_days, REPORT_KEYS, "left_semi"),
        "orders-of-changed-days",
    )
    settlements = changed_days.join(
        compute_daily_settlement(
            detail_layer.listed_sales(orders), orders, restaurants
        ),
        REPORT_KEYS,
        "left",
    )
    settlements = with_columns(settlements, edition=next_version).select(
        report_table.read().columns
    )
    merge(
        report_table,
        settlements,
        MergeSpec.latest(
            settlements.columns, REPORT_KEYS, ["edition"], keep="orders_count > 0"
        ),
        {"layer": checkpoint},
    )


def compute_settlement_from_sources(
    documents: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute the settlement report directly from the given source rows, without persisting intermediate layers."""
    restaurants = get_current_documents(
        documents, "restaurants", "name string, menu array<struct<_id: string>>"
    )
    restaurants = materialize_if_needed(restaurants, "restaurants")
    listed_products = restaurants.selectExpr(
        "explode(menu._id) AS product_id"
    ).distinct()
    users = (
        filter_collection(documents, "users")
        .selectExpr("object_id AS user_id")
        .distinct()
    )
    orders = materialize_if_needed(
        get_current_orders(documents).where("order_ts IS NOT NULL"), "orders"
    )
    return compute_daily_settlement(
        lookup_join(
            materialize_if_needed(extract_sales_lines(events), "sales-lines"),
            listed_products,
            ["product_id"],
            "left_semi",
        ),
        lookup_join(orders, users, ["user_id"], "left_semi"),
        restaurants.selectExpr("object_id AS restaurant_id", "name AS restaurant_name"),
    )


def merge_report(report_table: Table, report: DataFrame) -> None:
    """Upsert a complete ``report`` into ``report_table`` in a single commit, recording each row's ``merge_action``.

    Matched rows take the new metrics (``updated`` or ``unchanged``) but keep their published
    restaurant name. Rows missing from the new report are retained as ``stale``; new rows are marked
    ``inserted``.
    """
    if not report_table.exists:
        report_table.append(with_columns(report, merge_action="'inserted'"))
        return

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *REPORT_KEYS,
            f"restaurant_name AS {alias}_name",
            f"struct({', '.join(METRIC_COLUMNS)}) AS {alias}",
        )

    merged = with_columns(
        prepare_join_side(report_table.read(), "old").join(
            prepare_join_side(report, "new"), REPORT_KEYS, "full"
        ),
        restaurant_name="if(old IS NULL, new_name, old_name)",
        figures="coalesce(new, old)",
        merge_action="""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'stale'
            WHEN old <=> new THEN 'unchanged' ELSE 'updated' END""",
    )
    report_table.replace(
        merged.select(
            "restaurant_id",
            "restaurant_name",
            "settlement_date",
            "figures.*",
            "merge_action",
        )
    )
