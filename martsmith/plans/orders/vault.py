"""Data Vault model for orders: hubs for entities, links for relationships, satellites for descriptive attributes.

Every hash key is a deterministic UUIDv5 of business values, so loads need no lookups between tables, and
reprocessing a message is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import UUID

from pyspark.sql import DataFrame

from martsmith.functions.keys import uuid5
from martsmith.functions.times import format_timestamp, to_utc_time
from martsmith.operators.columns import with_columns
from martsmith.operators.latest import first_per_key
from martsmith.operators.merge import merge
from martsmith.parallel import run_concurrently
from martsmith.sizing import fits_single_task
from martsmith.sources.folds import MergeSpec
from martsmith.sources.scratch import materialize
from martsmith.sources.warehouse import Warehouse

# UUID namespace for all hash keys, delimiter for composite keys, and record source name.
KEY_NAMESPACE = UUID("7f288a2e-0ad0-4039-8e59-6c9838d87307")
KEY_SEPARATOR = "#$#"
LOAD_SOURCE = "orders-system-kafka"

# Business key of each entity. Product and category are at the order item grain.
BUSINESS_KEYS = {
    "user": "user_id",
    "restaurant": "restaurant_id",
    "order": "order_id",
    "product": "product_id",
    "category": "category_name",
}
ITEM_ENTITIES = {"product", "category"}
ITEM_COLUMNS = "product_id, price, quantity, dish, category_name"

# The entities that make up a menu, and the order columns their tables need.
MENU_ENTITIES = {"restaurant", *ITEM_ENTITIES}
MENU_COLUMNS = (
    "restaurant_id",
    "restaurant_name",
    "product_id",
    "dish",
    "category_name",
)


def vault_key(*key_parts: str) -> str:
    """Return a SQL expression for the hash key of one or more business values, in the given order."""
    return uuid5(KEY_NAMESPACE, _concat_key_parts(key_parts))


def _concat_key_parts(key_parts: Sequence[str]) -> str:
    cast_exprs = ", ".join(f"cast({part} AS string)" for part in key_parts)
    return f"concat_ws('{KEY_SEPARATOR}', {cast_exprs})"


@dataclass(frozen=True)
class VaultTable:
    """A hub, link or satellite for one or two ``entities``, with ``attributes`` derived from order columns."""

    name: str
    key: str
    key_values: Sequence[str]
    entities: Sequence[str]
    attributes: Mapping[str, str]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(f"orders/{self.name}")

    def load(
        self,
        orders: DataFrame,
        warehouse: Warehouse,
        menu_items: DataFrame | None = None,
    ) -> None:
        """Merge new rows from enriched ``orders`` into the table, keeping the earliest message per key.

        ``menu_items`` is the output of `extract_menu_items` for these orders. If given, menu-only tables read it instead.
        """
        item_entities = ITEM_ENTITIES.intersection(self.entities)
        if menu_items is not None and MENU_ENTITIES.issuperset(self.entities):
            orders = menu_items.where("has_items") if item_entities else menu_items
        elif item_entities:
            orders = orders.selectExpr("*", f"inline(products) AS ({ITEM_COLUMNS})")
        key_exprs = {
            self.key: _concat_key_parts(self.key_values),
            **{
                f"h_{entity}_pk": _concat_key_parts([BUSINESS_KEYS[entity]])
                for entity in self.entities
            },
        }
        columns = {
            **key_exprs,
            **self.attributes,
            "load_dt": "received_at",
            "load_src": f"'{LOAD_SOURCE}'",
        }
        projected = orders.selectExpr(
            *(f"{expr} AS {name}" for name, expr in columns.items()), "msg_offset"
        )
        # Deduplicate first, since hashing the keys is the expensive step.
        deduplicated = first_per_key(projected, [self.key], ["msg_offset"])
        hashed = with_columns(
            deduplicated, **{name: vault_key(name) for name in key_exprs}
        )
        merge(
            warehouse.table(f"orders/{self.name}"),
            hashed,
            MergeSpec.first(hashed.columns, [self.key], ["msg_offset"]),
        )


def _hub(entity: str, **attributes: str) -> VaultTable:
    key = BUSINESS_KEYS[entity]
    return VaultTable(
        f"h_{entity}", f"h_{entity}_pk", [key], [entity], {key: key, **attributes}
    )


def _link(left: str, right: str) -> VaultTable:
    key_parts = [BUSINESS_KEYS[left], BUSINESS_KEYS[right]]
    return VaultTable(
        f"l_{left}_{right}", f"hk_{left}_{right}_pk", key_parts, [left, right], {}
    )


def _satellite(entity: str, suffix: str, **attributes: str) -> VaultTable:
    """Define a satellite. Its key includes its attributes, so it has one row per distinct set of values, not per change."""
    key_parts = [BUSINESS_KEYS[entity], *attributes.values()]
    return VaultTable(
        f"s_{entity}_{suffix}",
        f"hk_{entity}_{suffix}_pk",
        key_parts,
        [entity],
        attributes,
    )


USER_HUB = _hub("user")
ORDER_HUB = _hub("order", order_dt="order_dt")
HUBS = (USER_HUB, _hub("restaurant"), _hub("product"), _hub("category"), ORDER_HUB)

ORDER_USER = _link("order", "user")
ORDER_PRODUCT = _link("order", "product")
LINKS = (
    ORDER_USER,
    ORDER_PRODUCT,
    _link("product", "restaurant"),
    _link("product", "category"),
)

# A product's category can differ between restaurants, so an order's categories can't be derived from LINKS.
ORDER_CATEGORY = _link("order", "category")

ORDER_COST = _satellite("order", "cost", cost="cost", payment="payment")
ORDER_STATUS = _satellite("order", "status", status="status")
SATELLITES = (
    ORDER_COST,
    ORDER_STATUS,
    _satellite(
        "user",
        "names",
        username="user_name",
        userlogin="coalesce(user_login, user_name)",
    ),
    _satellite("restaurant", "names", name="restaurant_name"),
    _satellite("product", "names", name="dish"),
)


def extract_menu_items(orders: DataFrame) -> DataFrame:
    """Materialize the first occurrence of each menu item, per restaurant and name variant, for reuse across tables.

    The result scales with menu size, not order volume. An order without items still yields a row for its restaurant.
    """
    items = orders.selectExpr(
        "*",
        "size(products) > 0 AS has_items",
        f"inline_outer(products) AS ({ITEM_COLUMNS})",
    )
    keys = [*MENU_COLUMNS, "has_items"]
    return materialize(
        first_per_key(
            items.select(*keys, "received_at", "msg_offset"), keys, ["msg_offset"]
        ),
        "menus",
    )


def load_tables(
    tables: Sequence[VaultTable],
    orders: DataFrame,
    warehouse: Warehouse,
    menu_items: DataFrame | None = None,
) -> None:
    """Load the given vault tables concurrently."""
    run_concurrently(
        warehouse.spark,
        *(partial(table.load, orders, warehouse, menu_items) for table in tables),
    )


def load_vault(orders: DataFrame, warehouse: Warehouse) -> None:
    """Load all vault tables, hubs first, so that readers never see an orphaned link or satellite row."""
    menu_items = None if fits_single_task(orders) else extract_menu_items(orders)
    load_tables(HUBS, orders, warehouse, menu_items)
    load_tables([*LINKS, ORDER_CATEGORY, *SATELLITES], orders, warehouse, menu_items)


def order_reports(orders: DataFrame) -> DataFrame:
    """Build one report per enriched order, replacing all IDs with vault hash keys."""
    category_expr = (
        f"struct({vault_key('product.category')} AS id, product.category AS name)"
    )
    product_expr = f"struct({vault_key('product.id')} AS id, product.name AS name, {category_expr} AS category)"
    return orders.selectExpr(
        "msg_offset",
        "received_at",
        f"{vault_key('order_id')} AS object_id",
        "'order_report' AS object_type",
        f"{format_timestamp(to_utc_time('current_timestamp()'))} AS sent_dttm",
        f"{format_timestamp('order_dt')} AS order_dt",
        "status",
        f"{vault_key('restaurant_id')} AS restaurant_id",
        "restaurant_name",
        f"{vault_key('user_id')} AS user_id",
        "user_name AS username",
        f"transform(products, product -> {product_expr}) AS products",
    )
