"""Product history (SCD Type 2) and point-in-time menu price lookups for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.functions.times import END_OF_TIME, timestamp_literal
from martsmith.operators.columns import with_columns
from martsmith.operators.incremental import get_increment
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import replace_groups
from martsmith.operators.periods import (
    merge_adjacent_periods,
    with_active_to,
    with_value_as_of,
)
from martsmith.operators.skew import lookup_join
from martsmith.plans.settlement.documents import (
    filter_collection,
    get_current_orders,
    explode_menu_items,
    extract_sales_lines,
    parse_document_fields,
)
from martsmith.sources.scratch import materialize_if_needed
from martsmith.sources.warehouse import Warehouse

PRODUCT_KEYS = ["restaurant_id", "product_id"]


def load_product_history(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return the validity periods of each product's name and price, using all exported versions.

    The full history is recomputed for every restaurant with a new version. This closes superseded
    periods and also handles late-arriving versions.
    """
    history_table = warehouse.table("settlement/product_history")
    versions = filter_collection(documents, "restaurants")
    if increment := get_increment(history_table, versions, "change_id"):
        changed_restaurants = increment.rows.select("object_id").distinct()
        if history_table.exists:
            versions = lookup_join(
                versions, changed_restaurants, ["object_id"], "left_semi"
            )
        item_versions = _build_menu_item_versions(
            versions, "name: string, price: decimal(14,5)"
        )
        periods = merge_adjacent_periods(
            item_versions, PRODUCT_KEYS, ["name", "price"]
        ).selectExpr(
            *PRODUCT_KEYS,
            "name AS product_name",
            "price AS product_price",
            "active_from",
            f"coalesce(active_to, {timestamp_literal(END_OF_TIME)}) AS active_to",
        )
        replace_groups(
            history_table,
            changed_restaurants.toDF("restaurant_id"),
            periods,
            increment.progress,
        )
    return history_table.read()


def compare_menu_prices(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each sales line's price with the restaurant's menu price as of the order timestamp."""
    orders = (
        get_current_orders(documents)
        .select("order_key", "restaurant_id", "order_ts")
        .dropna()
    )
    lines = materialize_if_needed(
        extract_sales_lines(events, "product_id: string, price: decimal(14,2)"),
        "sales-lines",
    )
    sales = lookup_join(lines, orders, ["order_key"]).selectExpr(
        "event_id", "line_no", *PRODUCT_KEYS, "order_ts", "price AS charged_price"
    )
    prices = _build_menu_item_versions(
        filter_collection(documents, "restaurants"), "price: decimal(14,2)"
    )
    sales_with_prices = with_value_as_of(
        materialize_if_needed(sales, "sales"), prices, PRODUCT_KEYS, "order_ts", "price"
    )
    price_gap_expr = "try_cast(charged_price - menu_price AS decimal(14,2))"
    return with_columns(
        sales_with_prices.withColumnRenamed("price", "menu_price"),
        price_gap=price_gap_expr,
    )


def _build_menu_item_versions(versions: DataFrame, item_fields: str) -> DataFrame:
    """Return one row per product and menu version, valid until the restaurant's next version."""
    menu_versions = versions.selectExpr(
        "object_id AS restaurant_id",
        "update_ts AS active_from",
        "change_id",
        "object_value",
    )
    deduplicated = latest_per_key(
        menu_versions, ["restaurant_id", "active_from"], ["change_id"]
    ).drop("change_id")
    periods = with_active_to(deduplicated, ["restaurant_id"])
    menus = parse_document_fields(
        periods, f"menu array<struct<_id: string, {item_fields}>>"
    )
    return materialize_if_needed(
        explode_menu_items(menus, ["restaurant_id", "active_from"]), "listings"
    )
