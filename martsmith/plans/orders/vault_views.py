"""Views over the order vault: one union per table type, and a business view of current orders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.operators.skew import lookup_join
from martsmith.plans.orders import vault
from martsmith.plans.orders.vault import VaultTable
from martsmith.sources.warehouse import Warehouse

CURRENT_ORDER_TABLES = (
    vault.ORDER_HUB,
    vault.USER_HUB,
    vault.ORDER_USER,
    vault.ORDER_PRODUCT,
    vault.ORDER_CATEGORY,
    vault.ORDER_COST,
    vault.ORDER_STATUS,
)


def read_all_hubs(warehouse: Warehouse) -> DataFrame:
    """Union the five hubs, casting their business keys to strings."""

    def get_columns(hub: VaultTable) -> list[str]:
        return [
            f"cast({hub.key_values[0]} AS string)",
            "order_dt" if "order_dt" in hub.attributes else "NULL",
        ]

    return _union_tables(
        vault.HUBS, warehouse, get_columns, "hub", "hub_pk", "business_key", "order_dt"
    )


def read_all_links(warehouse: Warehouse) -> DataFrame:
    """Union the four links, including their left and right hub keys."""

    def get_columns(link: VaultTable) -> list[str]:
        return [f"h_{entity}_pk" for entity in link.entities]

    return _union_tables(
        vault.LINKS, warehouse, get_columns, "link", "link_pk", "left_pk", "right_pk"
    )


def read_all_satellites(warehouse: Warehouse) -> DataFrame:
    """Union the five satellites, casting their one or two attributes to strings."""

    def get_columns(satellite: VaultTable) -> list[str]:
        cast_exprs = [
            f"cast({name} AS string)" for name in (*satellite.attributes, "NULL")
        ]
        return [f"h_{satellite.entities[0]}_pk", *cast_exprs[:2]]

    return _union_tables(
        vault.SATELLITES,
        warehouse,
        get_columns,
        "satellite",
        "sat_pk",
        "hub_pk",
        "attr_1",
        "attr_2",
    )


def build_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return one row per order with its user, latest status and cost, and product and category counts.

    The inputs all share the order key, so they are unioned and aggregated once instead of joined.
    """
    users = vault.USER_HUB.read(warehouse).select("h_user_pk", "user_id")
    sources = [
        (vault.ORDER_HUB.read(warehouse), ["order_id", "order_dt"]),
        (
            lookup_join(vault.ORDER_USER.read(warehouse), users, ["h_user_pk"]),
            ["user_id"],
        ),
        (vault.ORDER_STATUS.read(warehouse), ["struct(load_dt, status) AS status_row"]),
        (
            vault.ORDER_COST.read(warehouse),
            ["struct(load_dt, cost, payment) AS cost_row"],
        ),
        (vault.ORDER_PRODUCT.read(warehouse), ["true AS is_product"]),
        (vault.ORDER_CATEGORY.read(warehouse), ["true AS is_category"]),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df.selectExpr("h_order_pk", *columns) for df, columns in sources),
    )
    orders = aggregate_by(
        unioned,
        ["h_order_pk"],
        order_id="min(order_id)",
        order_dt="min(order_dt)",
        user_id="min(user_id)",
        status="max(status_row).status",
        cost="max(cost_row).cost",
        payment="max(cost_row).payment",
        product_count="count(is_product)",
        category_count="count(is_category)",
    )
    return orders.drop("h_order_pk")


def _union_tables(
    tables: Sequence[VaultTable],
    warehouse: Warehouse,
    get_columns: Callable[[VaultTable], list[str]],
    *output_columns: str,
) -> DataFrame:
    metadata_columns = ("load_dt", "load_src")

    def read_table(table: VaultTable) -> DataFrame:
        return table.read(warehouse).selectExpr(
            f"'{table.name}'", table.key, *get_columns(table), *metadata_columns
        )

    return reduce(DataFrame.union, map(read_table, tables)).toDF(
        *output_columns, *metadata_columns
    )
