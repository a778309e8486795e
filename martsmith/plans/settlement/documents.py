"""Typed views of the order system's JSON documents and the bonus system's events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martsmith.operators.json_fields import with_parsed_json
from martsmith.operators.latest import first_per_key, latest_per_key
from martsmith.sizing import ensure_min_parallelism

# Ordering columns for an object's versions; the highest is the current version.
VERSION_COLUMNS = ("update_ts", "change_id")

USER_FIELDS = "name string, login string"
ORDER_FIELDS = "date timestamp_ntz, final_status string, user struct<id: string>, restaurant struct<id: string>"
PAYMENT_FIELDS = """product_id: string, quantity: int, price: decimal(14,2), product_cost: decimal(14,2),
    bonus_payment: decimal(14,2), bonus_grant: decimal(14,2)"""


def filter_collection(documents: DataFrame, collection_name: str) -> DataFrame:
    return documents.where(f"collection_name = '{collection_name}'")


def parse_document_fields(versions: DataFrame, schema: str) -> DataFrame:
    """Replace ``object_value`` with its top-level fields, parsed using the DDL ``schema``."""
    other_columns = [name for name in versions.columns if name != "object_value"]
    return with_parsed_json(versions, "object_value", schema, "document").select(
        *other_columns, "document.*"
    )


def get_current_documents(
    documents: DataFrame, collection_name: str, schema: str
) -> DataFrame:
    """Return ``object_id``, `VERSION_COLUMNS` and the parsed fields of each object's latest version. Older versions are not parsed."""
    versions = filter_collection(documents, collection_name).select(
        "object_id", *VERSION_COLUMNS, "object_value"
    )
    return parse_document_fields(
        latest_per_key(versions, ["object_id"], VERSION_COLUMNS), schema
    )


def get_current_orders(documents: DataFrame) -> DataFrame:
    """Return the latest version of each order. Any field may be null."""
    return get_current_documents(documents, "orders", ORDER_FIELDS).selectExpr(
        "object_id AS order_key",
        "final_status AS order_status",
        "date AS order_ts",
        "user.id AS user_id",
        "restaurant.id AS restaurant_id",
        *VERSION_COLUMNS,
    )


def explode_menu_items(menus: DataFrame, menu_keys: Sequence[str]) -> DataFrame:
    """Explode ``menu`` into one row per product, renaming ``_id`` to ``product_id`` and keeping the first of any duplicates."""
    other_columns = [name for name in menus.columns if name != "menu"]
    exploded = menus.selectExpr(
        *other_columns, "posexplode(menu) AS (position, entry)"
    ).select(*other_columns, "position", "entry.*")
    menu_items = exploded.withColumnRenamed("_id", "product_id").where(
        "product_id IS NOT NULL"
    )
    return first_per_key(menu_items, [*menu_keys, "product_id"], ["position"]).drop(
        "position"
    )


def extract_sales_lines(
    events: DataFrame, payment_fields: str = PAYMENT_FIELDS
) -> DataFrame:
    """Explode bonus transactions into product lines with ``event_id``, ``line_no``, ``order_key`` and ``payment_fields``.

    ``product_cost`` is renamed to ``total_sum`` to match the warehouse schema.
    """
    transactions = with_parsed_json(
        ensure_min_parallelism(events.where("event_type = 'bonus_transaction'")),
        "event_value",
        f"order_id string, product_payments array<struct<{payment_fields}>>",
        "sale",
    )
    lines = transactions.selectExpr(
        "id", "sale.order_id", "posexplode(sale.product_payments) AS (position, line)"
    )
    lines = lines.selectExpr(
        "id AS event_id", "position + 1 AS line_no", "order_id AS order_key", "line.*"
    )
    return lines.withColumnRenamed("product_cost", "total_sum")
