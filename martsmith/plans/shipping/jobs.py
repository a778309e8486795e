"""Entry points of the shipping warehouse. They read ``shipping_log`` from ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.shipping import dictionaries, reports
from martsmith.plans.shipping.delay_model import predict_delays
from martsmith.plans.shipping.migration import (
    STATUS_TABLE,
    STATUS_COLUMNS,
    ShippingTables,
)
from martsmith.plans.shipping.shipments import (
    LIVE_STATUS_TABLE,
    start_status_stream,
    shipments,
)
from martsmith.sources.raw import read_raw, stream_raw
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.runner import StreamOptions


def shipping_country_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of destination countries and their base rates."""
    return dictionaries.load_countries(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def shipping_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of delivery types, models and rates."""
    return dictionaries.load_transfers(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def shipping_agreements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of vendor agreements."""
    agreements = dictionaries.load_agreements(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return agreements.drop("agreement_terms_id")


def shipping_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of each shipment's latest status and its booking and receipt timestamps."""
    status = shipments(_log(spark, data_dir), "status", "state").select(*STATUS_COLUMNS)
    return Warehouse(spark, warehouse_dir).refresh(STATUS_TABLE, status)


def shipping_info(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the normalised tables and return shipments joined to the country and transfer dimensions."""
    tables = ShippingTables.migrate(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return tables.described("shipping_country_id", "transfer_type_id").select(
        "shippingid",
        "vendorid",
        "payment_amount",
        "shipping_plan_datetime",
        "agreementid",
        *tables.countries.columns,
        *tables.transfers.columns,
    )


def shipping_datamart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days_if_on_time: int | None = None,
) -> DataFrame:
    """Rebuild the normalised tables and expose durations, delays, tax and profit as the view ``shipping_datamart``."""
    tables = ShippingTables.migrate(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    tables.datamart(days_if_on_time).createOrReplaceTempView("shipping_datamart")
    return spark.table("shipping_datamart")


def shipping_status_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Update each shipment's status from newly arrived log files."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_status_stream(
        stream_raw(spark, data_dir, "shipping_log", batch_bytes), warehouse
    )
    return warehouse.read(LIVE_STATUS_TABLE)


def shipping_constraint_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the log's violations of the normalised tables' key and type constraints, and save the counts."""
    counts = reports.count_constraint_violations(_log(spark, data_dir))
    return Warehouse(spark, warehouse_dir).refresh("shipping/audit", counts)


def shipping_vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendors by delivery type on volume, delays, returns and profit."""
    return reports.build_vendor_scorecard(_log(spark, data_dir))


def shipping_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive states, per destination country."""
    return reports.compute_state_durations(_log(spark, data_dir))


def shipping_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time percentiles per destination country and month."""
    return reports.compute_duration_quantiles(_log(spark, data_dir))


def shipping_delay_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2022, 4, 1)
) -> DataFrame:
    """Predict the delay probability for every shipment booked on or after ``learn_before``."""
    return predict_delays(_log(spark, data_dir), learn_before)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "shipping_log")
