"""Running order counts, updated incrementally from the order report stream.

Each order is counted once per counter row, regardless of how many messages reference it or how far apart they arrive.
Each counter table has a deduplication table that records the orders already counted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import merge
from martsmith.operators.skew import prefilter_lookup
from martsmith.sources.folds import MergeSpec
from martsmith.sources.scratch import materialize
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.runner import MicroBatch


@dataclass(frozen=True)
class CounterTable:
    """A table of order counts. ``columns`` maps output columns to expressions over a report and its exploded ``product``.

    Columns not in ``keys`` are display names, which take their value from the latest report.
    """

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(f"orders/{self.name}").select(*self.columns, "order_cnt")

    def add(self, reports: DataFrame, batch: MicroBatch) -> None:
        """Add a batch's orders to the counts, skipping cancelled and previously counted orders.

        The counts are committed before the deduplication table. If the run fails between the two commits, the
        replayed batch finds the same new orders and writes them only to the deduplication table.
        """
        counts_table, dedup_table = (
            batch.warehouse.table(f"orders/{self.name}{suffix}")
            for suffix in ("", "_orders")
        )
        if batch.is_in(dedup_table):
            return
        dedup_keys = [*self.keys, "object_id"]
        items = reports.where("status != 'CANCELLED'").selectExpr(
            "*", "explode_outer(products) AS product"
        )
        select_exprs = (f"{expr} AS {name}" for name, expr in self.columns.items())
        increments = latest_per_key(
            items.selectExpr(*select_exprs, "object_id", "msg_offset"),
            dedup_keys,
            ["msg_offset"],
        )
        if dedup_table.exists:
            already_counted = with_columns(
                prefilter_lookup(dedup_table.read(), reports, ["object_id"]),
                order_cnt="0L",
            )
            increments = increments.join(already_counted, dedup_keys, "left").fillna(
                1, ["order_cnt"]
            )
        else:
            increments = with_columns(increments, order_cnt="1L")
        increments = materialize(increments, "mentions")

        if not batch.is_in(counts_table):
            latest_name_exprs = {
                name: f"max_by({name}, msg_offset)"
                for name in self.columns
                if name not in self.keys
            }
            merge_spec = MergeSpec(
                self.keys,
                {
                    **latest_name_exprs,
                    "order_cnt": "sum(order_cnt)",
                    "msg_offset": "max(msg_offset)",
                },
            )
            merge(
                counts_table,
                merge_spec(increments.select(*self.keys, *merge_spec.aggregates)),
                merge_spec,
                batch.receipt,
            )
        dedup_table.append(
            increments.where("order_cnt = 1").select(*dedup_keys), batch.receipt
        )


_CATEGORY_COLUMNS = {
    "category_id": "product.category.id",
    "category_name": "product.category.name",
}

USER_PRODUCTS = CounterTable(
    "user_product_counters",
    ("user_id", "product_id"),
    {"user_id": "user_id", "product_id": "product.id", "product_name": "product.name"},
)
USER_CATEGORIES = CounterTable(
    "user_category_counters",
    ("user_id", "category_id"),
    {"user_id": "user_id", **_CATEGORY_COLUMNS},
)
RESTAURANT_CATEGORIES = CounterTable(
    "restaurant_category_counters",
    ("restaurant_id", "category_id"),
    {
        "restaurant_id": "restaurant_id",
        "restaurant_name": "restaurant_name",
        **_CATEGORY_COLUMNS,
    },
)
COUNTER_TABLES = (USER_PRODUCTS, USER_CATEGORIES, RESTAURANT_CATEGORIES)
