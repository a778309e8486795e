"""Courier pay entry points. They read ``courier_pages`` (and ``source_documents`` for reconciliation) from ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martsmith.parallel import run_concurrently
from martsmith.plans.couriers import tables
from martsmith.plans.couriers.ledger import (
    TIERS,
    Tier,
    find_discrepancies,
    compute_monthly_pay,
    summarize_payouts,
)
from martsmith.plans.couriers.pages import (
    DELIVERIES,
    read_page_bundles,
    read_page_files,
)
from martsmith.sources.layout import TableLayout
from martsmith.sources.raw import read_raw
from martsmith.sources.warehouse import Warehouse

LEDGER = "couriers/ledger"
LEDGER_LAYOUT = TableLayout(
    sort_by=["courier_id", "settlement_year", "settlement_month"]
)


def courier_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the courier dimension from the landed pages."""
    return tables.load_couriers(
        _read_pages(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def delivery_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the delivery fact table, including ratings and tips, from the landed pages."""
    return tables.load_deliveries(
        _read_pages(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def courier_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tiers: Sequence[Tier] = TIERS,
) -> DataFrame:
    """Rebuild the staging tables, courier dimension and delivery facts, then each courier's monthly pay."""
    pages = _read_pages(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    couriers, deliveries = run_concurrently(
        spark,
        lambda: tables.load_couriers(pages, warehouse),
        lambda: tables.load_deliveries(pages, warehouse),
    )
    return warehouse.refresh(
        LEDGER, compute_monthly_pay(deliveries, couriers, tiers), LEDGER_LAYOUT
    )


def courier_files_payout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bundled: bool = False,
    tiers: Sequence[Tier] = TIERS,
) -> DataFrame:
    """Rebuild the ledger and its upstream tables from the page files in ``data_dir``, and return totals per pay date.

    Pages are stored one per file as ``<endpoint>/<page_no>-<page_offset>.json``, or as JSON Lines if ``bundled``.
    """
    pages = (read_page_bundles if bundled else read_page_files)(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    couriers = tables.load_couriers(pages, warehouse)
    deliveries = tables.load_deliveries(pages, warehouse)
    return summarize_payouts(
        warehouse.refresh(
            LEDGER, compute_monthly_pay(deliveries, couriers, tiers), LEDGER_LAYOUT
        )
    )


def delivery_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose deliveries don't reconcile with the order system."""
    deliveries = tables.build_deliveries(DELIVERIES.parse(_read_pages(spark, data_dir)))
    return find_discrepancies(deliveries, read_raw(spark, data_dir, "source_documents"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "courier_pages")
