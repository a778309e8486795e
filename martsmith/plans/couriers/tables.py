"""The courier dimension and the delivery fact table. Both are fully refreshed from the staged pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.operators.surrogates import with_surrogate_ids
from martsmith.parallel import run_concurrently
from martsmith.plans.couriers.pages import COURIERS, DELIVERIES
from martsmith.sources.warehouse import Warehouse


def build_deliveries(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest record for each delivery."""
    return DELIVERIES.last_records(parsed_pages).withColumnRenamed("sum", "order_sum")


def load_couriers(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the courier dimension. Existing couriers keep their surrogate ``id``."""
    staged = COURIERS.stage(pages, warehouse)
    dimension = warehouse.table("couriers/dim_couriers")
    couriers = COURIERS.last_records(staged).toDF("courier_id", "courier_name")
    run_concurrently(
        warehouse.spark,
        lambda: dimension.replace(
            with_surrogate_ids(couriers, dimension, ["courier_id"])
        ),
        lambda: COURIERS.set_aside(staged, warehouse),
    )
    return dimension.read()


def load_deliveries(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the delivery fact table."""
    staged = DELIVERIES.stage(pages, warehouse)
    facts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.refresh("couriers/fct_deliveries", build_deliveries(staged)),
        lambda: DELIVERIES.set_aside(staged, warehouse),
    )
    return facts
