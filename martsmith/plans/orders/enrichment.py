"""Validate order messages against the order system's users and menus, and enrich them with names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.columns import with_column_once
from martsmith.operators.merge import upsert
from martsmith.operators.skew import lookup_join
from martsmith.parallel import run_concurrently
from martsmith.plans.orders.messages import ENRICHED_ORDER_FORMAT, RAW_ORDER_FORMAT
from martsmith.plans.settlement.documents import (
    USER_FIELDS,
    VERSION_COLUMNS,
    get_current_documents,
)
from martsmith.sizing import is_auto_broadcastable
from martsmith.sources.scratch import materialize_if_needed
from martsmith.sources.table import Table
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.topics import MESSAGE_COLUMNS

RESTAURANT_FIELDS = (
    "name string, menu array<struct<_id: string, name: string, category: string>>"
)

NEGATIVE_AMOUNT_CHECK = "if(cost < 0 OR payment < 0, 'negative_amount', NULL)"
UNKNOWN_REFERENCE_CHECK = """CASE
    WHEN user_name IS NULL THEN 'unknown_user'
    WHEN restaurant_name IS NULL THEN 'unknown_restaurant'
    WHEN exists(products, product -> product.name IS NULL OR product.category IS NULL) THEN 'unknown_product' END"""


class ReferenceCatalog:
    """Lookup tables of the current users and restaurants, including menus.

    ``read_documents`` is called for every batch, so each order is checked against all documents that arrived before it.
    Only new versions are parsed. The tables are stored in scratch space, where Spark has size statistics for them.
    Use a separate catalog for each stream.
    """

    def __init__(self, spark: SparkSession, read_documents: Callable[[], DataFrame]):
        self._read_documents = read_documents
        scratch_warehouse = Warehouse(spark)
        self._users = scratch_warehouse.table("users")
        self._restaurants = scratch_warehouse.table("restaurants")
        self._versions_seen = 0
        self._last_change_id = None

    def check(self, messages: DataFrame) -> DataFrame:
        """Enrich every raw order message and set ``reason`` to its first validation failure, if any.

        Each menu is nested in its restaurant's row, so products are resolved with array lookups within that
        row. This avoids exploding orders into items and re-aggregating them.
        """
        users, restaurants = self._users_and_restaurants()
        orders = RAW_ORDER_FORMAT.read(messages)
        if not (is_auto_broadcastable(users) and is_auto_broadcastable(restaurants)):
            orders = materialize_if_needed(orders, "orders")
        joined = lookup_join(orders, users, ["user_id"], "left")
        joined = lookup_join(
            joined, restaurants, ["restaurant_id"], "left", counted_in=orders
        )
        menu_indexes_expr = "transform(items, item -> cast(array_position(dish_ids, item.id) AS int) - 1)"
        product_expr = """struct(item.id AS id, item.price AS price, item.quantity AS quantity,
            get(dish_names, place) AS name, get(dish_categories, place) AS category)"""
        enriched = with_column_once(
            joined,
            "products",
            f"zip_with(items, {menu_indexes_expr}, (item, place) -> {product_expr})",
        )
        reason_expr = f"coalesce(reason, {NEGATIVE_AMOUNT_CHECK}, {UNKNOWN_REFERENCE_CHECK}) AS reason"
        return enriched.selectExpr(
            *MESSAGE_COLUMNS,
            *ENRICHED_ORDER_FORMAT.required,
            *ENRICHED_ORDER_FORMAT.optional,
            reason_expr,
        )

    def _users_and_restaurants(self) -> tuple[DataFrame, DataFrame]:
        self._catch_up(
            self._read_documents().where("collection_name IN ('users', 'restaurants')")
        )
        users = self._users.read().selectExpr(
            "object_id AS user_id", "name AS user_name", "login AS user_login"
        )
        restaurants = self._restaurants.read().selectExpr(
            "object_id AS restaurant_id",
            "name AS restaurant_name",
            "menu._id AS dish_ids",
            "menu.name AS dish_names",
            "menu.category AS dish_categories",
        )
        return users, restaurants

    def _catch_up(self, documents: DataFrame) -> None:
        """Upsert versions above the ``change_id`` high-water mark, or do a full refresh if any arrived out of order."""
        is_new = (
            "true"
            if self._last_change_id is None
            else f"change_id > {self._last_change_id}L"
        )
        total_count, new_count, max_change_id = documents.selectExpr(
            "count(*)", f"count_if({is_new})", "max(change_id)"
        ).first()
        is_incremental = (
            self._restaurants.exists
            and self._users.exists
            and total_count - new_count == self._versions_seen
        )

        def sync_table(table: Table, collection_name: str, fields: str) -> None:
            if is_incremental:
                upsert(
                    table,
                    get_current_documents(
                        documents.where(is_new), collection_name, fields
                    ),
                    ["object_id"],
                    VERSION_COLUMNS,
                )
            else:
                table.replace(get_current_documents(documents, collection_name, fields))

        if new_count or not is_incremental:
            run_concurrently(
                documents.sparkSession,
                lambda: sync_table(self._users, "users", USER_FIELDS),
                lambda: sync_table(self._restaurants, "restaurants", RESTAURANT_FIELDS),
            )
        self._versions_seen, self._last_change_id = total_count, max_change_id
