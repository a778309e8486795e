"""Entry points of the settlement warehouse. They read ``source_documents`` and ``bonus_outbox`` from ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import timestamp_literal
from martsmith.parallel import run_concurrently
from martsmith.plans.settlement import history, report, staging
from martsmith.plans.settlement.bonuses import build_bonus_accounts
from martsmith.plans.settlement.snowflake import SnowflakeSchema
from martsmith.sources.raw import read_raw
from martsmith.sources.scratch import materialize
from martsmith.sources.warehouse import Warehouse

MIN_ID = -(2**63)

# An interrupted copy loses at most one batch of work. A batch this size takes a few minutes on a cluster.
BATCH_ROWS = 100_000_000


def outbox_incremental_copy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Copy the new bonus events into staging, in batches of at most ``batch_rows``."""
    outbox = _read_bonus_events(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staged, state = staging.copy_table(outbox, "bonus_outbox", warehouse, batch_rows)
    return staged.withColumn(
        "last_loaded_id", state.position_of(F.lit("bonus_outbox")).cast("bigint")
    )


def documents_incremental_copy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Copy the changed documents into staging, in batches of about ``batch_rows`` per collection."""
    return staging.copy_documents(
        _read_documents(spark, data_dir), Warehouse(spark, warehouse_dir), batch_rows
    )


def documents_next_batch(
    spark: SparkSession,
    data_dir: str,
    batch_limits: Sequence[int] = (10_000, 100),
    watermark: datetime = staging.START_TIME,
) -> DataFrame:
    """Preview each collection's next batch after ``watermark``, for each of the ``batch_limits``."""
    return staging.preview_next_batches(
        _read_documents(spark, data_dir), batch_limits, watermark
    )


def documents_canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document version as canonical JSON, along with the object's earliest version with identical content."""
    return staging.canonicalize_versions(_read_documents(spark, data_dir))


def dds_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return the user dimension."""
    detail_layer = SnowflakeSchema(Warehouse(spark, warehouse_dir))
    detail_layer.load_users(_read_documents(spark, data_dir))
    return detail_layer.users()


def dds_restaurants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return the restaurant dimension."""
    detail_layer = SnowflakeSchema(Warehouse(spark, warehouse_dir))
    detail_layer.load_restaurants(_read_documents(spark, data_dir))
    return detail_layer.restaurants()


def dds_timestamps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new order timestamps to the time dimension and return it."""
    detail_layer = SnowflakeSchema(Warehouse(spark, warehouse_dir))
    detail_layer.load_timestamps(_read_documents(spark, data_dir))
    return detail_layer.timestamps()


def dds_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load the restaurant and product dimensions, and return the products on current menus."""
    detail_layer = SnowflakeSchema(Warehouse(spark, warehouse_dir))
    detail_layer.load_products(_read_documents(spark, data_dir))
    return detail_layer.products()


def dds_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load orders and their three dimensions, and return the orders with all foreign keys resolved."""
    detail_layer = SnowflakeSchema(Warehouse(spark, warehouse_dir))
    detail_layer.load_orders(_read_documents(spark, data_dir))
    return detail_layer.orders()


def dds_product_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load the whole detail layer, and return the sales lines with a resolved order and product."""
    detail_layer = SnowflakeSchema(Warehouse(spark, warehouse_dir))
    detail_layer.load_sales(
        _read_documents(spark, data_dir), _read_bonus_events(spark, data_dir)
    )
    return detail_layer.product_sales()


def dds_product_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the validity periods of each product's name and price (SCD Type 2)."""
    return history.load_product_history(
        _read_documents(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def sales_at_menu_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sales line's price with the menu price as of the order timestamp."""
    return history.compare_menu_prices(
        _read_documents(spark, data_dir), _read_bonus_events(spark, data_dir)
    )


def bonus_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bonus balance, rank, and total bonuses granted and spent."""
    return build_bonus_accounts(_read_bonus_events(spark, data_dir))


def settlement_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load staging, dimensions and facts, then merge each restaurant's daily settlement into the report."""
    documents = _read_documents(spark, data_dir)
    events = _read_bonus_events(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staged_documents, staged_events = run_concurrently(
        spark,
        lambda: staging.copy_table(
            documents, "document_versions", warehouse, start=MIN_ID, key="change_id"
        ),
        lambda: staging.copy_table(events, "bonus_outbox", warehouse, start=MIN_ID),
    )
    detail_layer = SnowflakeSchema(warehouse)
    report_table = warehouse.table(report.REPORT_TABLE)
    detail_layer.load_sales(staged_documents.rows, staged_events.rows)
    report.update_report(report_table, detail_layer)
    return report_table.read().drop("edition")


def settlement_late_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    published_at: datetime = datetime(2022, 4, 1),
) -> DataFrame:
    """Recompute the full report, upsert it into the published table, and return each row with its ``merge_action``.

    If the table does not exist yet, it is first initialized from the source rows before ``published_at``.
    """
    documents = _read_documents(spark, data_dir)
    events = _read_bonus_events(spark, data_dir)
    report_table = Warehouse(spark, warehouse_dir).table(report.CORRECTED_REPORT_TABLE)
    before_cutoff = f"< {timestamp_literal(published_at)}"

    def publish_initial_report() -> None:
        if not report_table.exists:
            initial_sources = documents.where(
                f"update_ts {before_cutoff}"
            ), events.where(f"event_ts {before_cutoff}")
            report.merge_report(
                report_table, report.compute_settlement_from_sources(*initial_sources)
            )

    corrected_report, _ = run_concurrently(
        spark,
        lambda: materialize(
            report.compute_settlement_from_sources(documents, events), "report"
        ),
        publish_initial_report,
    )
    report.merge_report(report_table, corrected_report)
    return report_table.read()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "source_documents")


def _read_bonus_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "bonus_outbox")
