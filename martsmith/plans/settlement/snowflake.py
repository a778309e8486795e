"""The detail layer: five dimensions and the sales fact table, each loaded incrementally.

Each table reads the source rows after its own watermark and commits the new watermark with the data.
Orders and sales that reference a late-arriving dimension row are stored with a null foreign key and retried
in later loads, so the result does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.functions.times import (
    END_OF_TIME,
    truncate_to_second,
    timestamp_literal,
    time_of_day,
)
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.incremental import Increment, get_increment
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import (
    filter_new_keys,
    merge,
    replace_groups,
    replace_where,
    upsert,
)
from martsmith.operators.skew import lookup_join, prefilter_lookup
from martsmith.operators.surrogates import with_surrogate_ids
from martsmith.parallel import run_concurrently
from martsmith.plans.settlement.documents import (
    USER_FIELDS,
    VERSION_COLUMNS,
    filter_collection,
    get_current_documents,
    get_current_orders,
    explode_menu_items,
    extract_sales_lines,
    parse_document_fields,
)
from martsmith.sources.folds import MergeSpec
from martsmith.sources.layout import TableLayout
from martsmith.sources.scratch import materialize, materialize_if_needed
from martsmith.sources.table import Progress, Table
from martsmith.sources.warehouse import Warehouse

OPEN_END_TIMESTAMP = timestamp_literal(END_OF_TIME)
MENU_FIELDS = "menu array<struct<_id: string, name: string, price: decimal(14,5)>>"
PRODUCT_KEYS = ["restaurant_sk", "product_id"]
PRODUCT_ATTRIBUTES = ("product_name", "product_price", "active_from", "active_to")


class SnowflakeSchema:
    """Loads a warehouse's detail layer tables and exposes views of their valid rows."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._users = warehouse.table("settlement/dm_users")
        self._restaurants = warehouse.table("settlement/dm_restaurants")
        self._timestamps = warehouse.table("settlement/dm_timestamps")
        self._products = warehouse.table("settlement/dm_products")
        self._orders = warehouse.table("settlement/dm_orders")
        self._sales = warehouse.table(
            "settlement/fct_product_sales",
            TableLayout(partition_by=["resolved"], regroup=False),
        )

    def users(self) -> DataFrame:
        return self._users.read().drop(*VERSION_COLUMNS)

    def restaurants(self) -> DataFrame:
        return self._restaurants.read().selectExpr(
            "id",
            "restaurant_id",
            "restaurant_name",
            "update_ts AS active_from",
            f"{OPEN_END_TIMESTAMP} AS active_to",
        )

    def timestamps(self) -> DataFrame:
        return self._timestamps.read()

    def products(self) -> DataFrame:
        """Return the products on current menus. Delisted products are soft-deleted and keep their id if relisted."""
        return (
            self._products.read()
            .where("listed")
            .select("id", "restaurant_id", "product_id", *PRODUCT_ATTRIBUTES)
        )

    def orders(self) -> DataFrame:
        """Return the orders whose user, restaurant and timestamp keys are resolved."""
        return (
            self._orders.read()
            .where("resolved")
            .drop("resolved", "days", "stored_in", *VERSION_COLUMNS)
        )

    def product_sales(self) -> DataFrame:
        """Return the sales lines of resolved orders, for products on any current or past menu."""
        resolved_orders = self.orders().selectExpr("id AS order_sk")
        lines = lookup_join(
            self._sales.read().where("resolved"),
            resolved_orders,
            ["order_sk"],
            "left_semi",
        )
        measure_columns = (
            "quantity",
            "price",
            "total_sum",
            "bonus_payment",
            "bonus_grant",
        )
        return lines.select(
            "event_id", "line_no", "order_key", "product_id", *measure_columns
        )

    def listed_sales(self, orders: DataFrame) -> DataFrame:
        """Return the resolved sales lines for products on a current menu, prefiltered for a join with ``orders``."""
        lines = prefilter_lookup(
            self._sales.read().where("resolved"), orders, ["order_key"]
        )
        listed_products = self.products().select("product_id").distinct()
        return lookup_join(lines, listed_products, ["product_id"], "left_semi")

    def mark(self) -> Progress:
        """Return a checkpoint of the layer's load progress, for use with `days_changed_since`."""
        return {
            "orders": self._orders.version,
            "products": self._products.version,
            "restaurants": self._restaurants.version,
            "event_id": self._sales.progress.get("id"),
        }

    def days_changed_since(self, checkpoint: Progress) -> DataFrame:
        """Return the ``restaurant_id`` and ``settlement_date`` pairs whose sales may have changed since ``checkpoint``.

        Includes the current and previous pairs of orders that were upserted, have new lines, or have a line for a
        product that was listed or delisted.
        """
        lines = self._sales.read()
        orders = self._orders.read()
        affected_lines = (
            lines
            if checkpoint["event_id"] is None
            else lines.where(f"event_id > {checkpoint['event_id']}L")
        )
        if checkpoint["products"] != self._products.version:
            changed_products = (
                self._products.read()
                .where(f"relisted_in > {checkpoint['products']}")
                .select("product_id")
                .distinct()
            )
            changed_product_lines = lookup_join(
                lines,
                materialize_if_needed(changed_products, "dishes"),
                ["product_id"],
                "left_semi",
            )
            affected_lines = affected_lines.unionByName(changed_product_lines)
        affected_orders = orders.join(
            materialize_if_needed(
                affected_lines.select("order_key").distinct(), "orders"
            ),
            "order_key",
            "left_semi",
        )
        return (
            affected_orders.unionByName(
                orders.where(f"stored_in > {checkpoint['orders']}")
            )
            .selectExpr("inline(days)")
            .dropna()
        )

    def load_users(self, documents: DataFrame) -> None:
        columns = ("object_id AS user_id", "name AS user_name", "login AS user_login")
        _load_dimension(
            self._users, documents, "users", USER_FIELDS, "user_id", columns
        )

    def load_restaurants(self, documents: DataFrame) -> None:
        columns = ("object_id AS restaurant_id", "name AS restaurant_name")
        _load_dimension(
            self._restaurants,
            documents,
            "restaurants",
            "name string",
            "restaurant_id",
            columns,
        )

    def load_timestamps(self, documents: DataFrame) -> None:
        if increment := get_increment(
            self._timestamps, filter_collection(documents, "orders"), "change_id"
        ):
            self._add_moments(get_current_orders(increment.rows), increment.progress)

    def load_products(self, documents: DataFrame) -> None:
        """Load restaurants, then the products from all their current and past menus."""
        self.load_restaurants(documents)
        # The restaurant dimension determines the current version, so do not read past its watermark.
        watermark_filter = (
            f"change_id <= {self._restaurants.progress.get('change_id', 'NULL')}"
        )
        increment = get_increment(
            self._products,
            filter_collection(documents, "restaurants").where(watermark_filter),
            "change_id",
        )
        if increment is None:
            return
        current_restaurants = self._restaurants.read().selectExpr(
            "restaurant_id",
            "id AS restaurant_sk",
            "change_id AS current_change_id",
            "update_ts AS current_ts",
        )
        versions = increment.rows.selectExpr(
            "object_id AS restaurant_id", *VERSION_COLUMNS, "object_value"
        )
        menus = materialize_if_needed(
            parse_document_fields(
                lookup_join(versions, current_restaurants, ["restaurant_id"]),
                MENU_FIELDS,
            ),
            "menus",
        )
        changed_restaurants = menus.select(
            "restaurant_sk", "current_change_id", "current_ts"
        ).distinct()
        menu_items = explode_menu_items(
            menus, ["restaurant_sk", "change_id"]
        ).withColumnsRenamed(
            {
                "name": "product_name",
                "price": "product_price",
                "update_ts": "active_from",
            }
        )
        menu_items = with_columns(
            menu_items, active_to=OPEN_END_TIMESTAMP, listed="false", relisted_in="0"
        )
        if self._products.exists:
            menu_items = menu_items.unionByName(
                lookup_join(
                    self._products.read().drop("id"),
                    changed_restaurants,
                    ["restaurant_sk"],
                )
            )
        products = _get_latest_menu_items(menu_items, self._products.version + 1)
        products_with_ids = with_surrogate_ids(products, self._products, PRODUCT_KEYS)
        replace_groups(
            self._products,
            changed_restaurants.select("restaurant_sk"),
            products_with_ids,
            increment.progress,
        )

    def load_orders(self, documents: DataFrame, with_products: bool = False) -> None:
        """Load users, restaurants, timestamps and optionally products, then load orders."""
        load_restaurants = (
            self.load_products if with_products else self.load_restaurants
        )
        increment, *_ = run_concurrently(
            self._spark,
            lambda: self._new_orders_with_moments(documents),
            lambda: self.load_users(documents),
            lambda: load_restaurants(documents),
        )
        progress = {
            **increment.progress,
            "parents": [self._users.version, self._restaurants.version],
        }
        if _matches_progress(self._orders, progress):
            return
        changes = self._resolve_orders(increment.rows)
        if self._orders.exists:
            unresolved = (
                self._orders.read()
                .where("NOT resolved")
                .select(*increment.rows.columns)
            )
            newly_resolved = self._resolve_orders(unresolved).where("resolved")
            changes = latest_per_key(
                changes.unionByName(newly_resolved), ["order_key"], VERSION_COLUMNS
            )
        changes = with_columns(
            with_surrogate_ids(changes, self._orders, ["order_key"]),
            days="array(struct(restaurant_id, cast(order_ts AS date) AS settlement_date))",
            stored_in=str(self._orders.version + 1),
        )
        latest_spec = MergeSpec.latest(
            changes.columns, ["order_key"], [*VERSION_COLUMNS, "resolved"]
        )
        change_tracking_aggs = {
            "days": "array_distinct(flatten(collect_list(days)))",
            "stored_in": "max(stored_in)",
        }
        merge(
            self._orders,
            changes,
            MergeSpec(
                latest_spec.keys, {**latest_spec.aggregates, **change_tracking_aggs}
            ),
            progress,
        )

    def load_sales(self, documents: DataFrame, events: DataFrame) -> None:
        """Load all dimensions, then the sales lines from bonus events after the id watermark."""
        increment, _ = run_concurrently(
            self._spark,
            lambda: self._new_lines(events),
            lambda: self.load_orders(documents, with_products=True),
        )
        progress = {
            **increment.progress,
            "parents": [self._orders.version, self._products.version],
        }
        if _matches_progress(self._sales, progress):
            return
        lines = increment.rows
        if self._sales.exists:
            lines = lines.unionByName(
                self._sales.read().where("NOT resolved").select(*lines.columns)
            )
        replace_where(self._sales, "NOT resolved", self._resolve_sales(lines), progress)

    def _new_lines(self, events: DataFrame) -> Increment:
        increment = get_increment(self._sales, events, "id")
        if increment is None:
            return Increment(extract_sales_lines(events.limit(0)), {})
        return Increment(
            materialize(extract_sales_lines(increment.rows), "sales-lines"),
            increment.progress,
        )

    def _new_orders_with_moments(self, documents: DataFrame) -> Increment:
        """Parse the new order documents once, for both the time dimension and the order table."""
        increment = get_increment(
            self._orders, filter_collection(documents, "orders"), "change_id"
        )
        if increment is None:
            return Increment(get_current_orders(documents.limit(0)), {})
        orders = materialize(get_current_orders(increment.rows), "orders")
        self._add_moments(orders, increment.progress)
        return Increment(orders, increment.progress)

    def _add_moments(self, orders: DataFrame, progress: Progress) -> None:
        order_timestamps = (
            orders.selectExpr(f"{truncate_to_second('order_ts')} AS ts")
            .dropna()
            .distinct()
        )
        new_timestamps = filter_new_keys(self._timestamps, order_timestamps, ["ts"])
        calendar_exprs = {
            "year": "year(ts)",
            "month": "month(ts)",
            "day": "day(ts)",
            "date": "cast(ts AS date)",
        }
        timestamps_with_ids = with_surrogate_ids(
            new_timestamps, self._timestamps, ["ts"]
        )
        self._timestamps.append(
            with_columns(timestamps_with_ids, **calendar_exprs, time=time_of_day("ts")),
            progress,
        )

    def _resolve_orders(self, orders: DataFrame) -> DataFrame:
        lookups = {
            "user_id": self._users.read().selectExpr("user_id", "id AS user_sk"),
            "restaurant_id": self._restaurants.read().selectExpr(
                "restaurant_id", "id AS restaurant_sk"
            ),
            "ts": self._timestamps.read().selectExpr("ts", "id AS timestamp_sk"),
        }
        joined = orders_with_ts = with_columns(
            orders, ts=truncate_to_second("order_ts")
        )
        for natural_key, lookup in lookups.items():
            joined = lookup_join(
                joined, lookup, [natural_key], "left", counted_in=orders_with_ts
            )
        surrogate_keys = ("user_sk", "restaurant_sk", "timestamp_sk")
        resolved_expr = " AND ".join(f"{name} IS NOT NULL" for name in surrogate_keys)
        return joined.selectExpr(
            *orders.columns, *surrogate_keys, f"{resolved_expr} AS resolved"
        )

    def _resolve_sales(self, lines: DataFrame) -> DataFrame:
        """Look up surrogate keys, preferring the product from the order's restaurant and falling back to any with that ``product_id``."""
        orders = self._orders.read().selectExpr(
            "order_key", "id AS order_sk", "restaurant_sk"
        )
        products = self._products.read()
        joined = lookup_join(
            lines,
            aggregate_by(products, ["product_id"], any_sk="min(id)"),
            ["product_id"],
            "left",
        )
        joined = materialize_if_needed(
            lookup_join(joined, orders, ["order_key"], "left", counted_in=lines),
            "keyed-lines",
        )
        joined = lookup_join(
            joined,
            products.selectExpr(*PRODUCT_KEYS, "id AS own_sk"),
            PRODUCT_KEYS,
            "left",
        )
        return joined.selectExpr(
            *lines.columns,
            "order_sk",
            "coalesce(own_sk, any_sk) AS product_sk",
            "order_sk IS NOT NULL AND any_sk IS NOT NULL AS resolved",
        )


def _load_dimension(
    dimension: Table,
    documents: DataFrame,
    collection_name: str,
    schema: str,
    natural_key: str,
    columns: tuple[str, ...],
) -> None:
    if increment := get_increment(
        dimension, filter_collection(documents, collection_name), "change_id"
    ):
        updates = get_current_documents(
            increment.rows, collection_name, schema
        ).selectExpr(*columns, *VERSION_COLUMNS)
        upsert(
            dimension,
            with_surrogate_ids(updates, dimension, [natural_key]),
            [natural_key],
            VERSION_COLUMNS,
            increment.progress,
        )


def _get_latest_menu_items(menu_items: DataFrame, table_version: int) -> DataFrame:
    """Return the latest record for each product. ``relisted_in`` is the last table version that listed or delisted it."""
    latest_items = aggregate_by(
        menu_items,
        ["restaurant_id", *PRODUCT_KEYS, "current_change_id", "current_ts"],
        entry=f"max_by(struct({', '.join(PRODUCT_ATTRIBUTES)}, change_id), struct(active_from, change_id))",
        was_listed="any(listed)",
        relisted_in="max(relisted_in)",
    )
    products = with_columns(
        latest_items.selectExpr(
            "*", "entry.*", "entry.change_id = current_change_id AS listed"
        ),
        active_to="if(listed, active_to, least(active_to, current_ts))",
        relisted_in=f"if(listed = was_listed, relisted_in, {table_version})",
    )
    return products.drop("entry", "was_listed", "current_change_id", "current_ts")


def _matches_progress(table: Table, progress: Progress) -> bool:
    return all(table.progress.get(name) == value for name, value in progress.items())
