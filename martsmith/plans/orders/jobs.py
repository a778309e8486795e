"""Entry points for the order jobs. They read ``broker_messages`` and ``source_documents`` from ``data_dir``.

The streaming jobs incrementally process the message files added since their last run, and return their output
table or topic. Files may arrive out of order: the result always matches processing in ``msg_offset`` order.
Rejected messages go to tables under ``orders/quarantine``; only the hourly metrics job drops them silently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.orders import counters, dishes, vault, vault_views
from martsmith.plans.orders.chain import OrderPipeline, start_enriched_order_stream
from martsmith.plans.orders.enrichment import ReferenceCatalog
from martsmith.plans.orders.hourly import (
    HOURLY_METRICS_TABLE,
    start_hourly_metrics_stream,
)
from martsmith.plans.orders.messages import (
    ENRICHED_ORDER_FORMAT,
    ORDER_REPORT_FORMAT,
    RAW_ORDER_FORMAT,
    serialize_enriched_orders,
    serialize_order_reports,
)
from martsmith.plans.orders.staging import STAGING_TABLE, stage_batch
from martsmith.plans.promos.campaigns import CAMPAIGN_FORMAT
from martsmith.sources.files import Folder
from martsmith.sources.raw import read_raw
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.formats import get_valid_messages, get_rejected_messages
from martsmith.streaming.runner import MicroBatch, StreamOptions, run_stream
from martsmith.streaming.topics import FolderTopic, LandedTopic


def order_chain(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Run staging, vault and counters as one streaming pipeline, and return the row count of each output."""
    source = LandedTopic(data_dir, "orders")
    warehouse = Warehouse(spark, warehouse_dir)
    pipeline = OrderPipeline(
        source,
        _create_catalog(spark, data_dir),
        warehouse,
        pace=StreamOptions(batch_bytes),
    )
    pipeline.run()
    return pipeline.sizes()


def order_service(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    topic_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
    every: str = "25 seconds",
) -> DataFrame:
    """Run the pipeline until a ``STOP`` file appears in ``warehouse_dir``, then stop gracefully and return row counts.

    Polls ``broker_messages``, or the folder topic at ``topic_dir``. User and menu updates are picked up as they land.
    """
    source = FolderTopic(topic_dir) if topic_dir else LandedTopic(data_dir, "orders")
    warehouse = Warehouse(spark, warehouse_dir)
    options = StreamOptions(batch_bytes, every=every)
    pipeline = OrderPipeline(
        source, _create_catalog(spark, data_dir), warehouse, pace=options
    )
    with pipeline.serving() as service:
        service.run_until(lambda: Folder(spark, warehouse.root).exists("STOP"))
    return pipeline.sizes()


def order_stage_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Upsert the latest message for each order into the staging table."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_stream(
        LandedTopic(data_dir, "orders").stream(spark, StreamOptions(batch_bytes)),
        stage_batch,
        warehouse,
        STAGING_TABLE,
    )
    return warehouse.read(STAGING_TABLE)


def order_enrich_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Enrich each valid order with user, restaurant and product names, and publish it."""
    warehouse = Warehouse(spark, warehouse_dir)
    topic = FolderTopic(warehouse.path("topics/enriched_orders"))

    def publish(orders: DataFrame, batch: MicroBatch) -> None:
        topic.publish(serialize_enriched_orders(orders), batch.label)

    _run_order_stream(data_dir, warehouse, batch_bytes, "enrichment", publish)
    return ENRICHED_ORDER_FORMAT.read(topic.read(spark)).select(
        "msg_offset", *ENRICHED_ORDER_FORMAT.required
    )


def order_report_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Publish a report with vault hash keys and product categories for each valid order message."""
    warehouse = Warehouse(spark, warehouse_dir)
    topic = FolderTopic(warehouse.path("topics/order_reports"))

    def publish(orders: DataFrame, batch: MicroBatch) -> None:
        topic.publish(serialize_order_reports(vault.order_reports(orders)), batch.label)

    _run_order_stream(data_dir, warehouse, batch_bytes, "reporting", publish)
    return ORDER_REPORT_FORMAT.read(topic.read(spark)).select(
        "msg_offset", *ORDER_REPORT_FORMAT.required
    )


def order_vault_hubs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Load the user, restaurant, product, category and order hubs."""
    warehouse = Warehouse(spark, warehouse_dir)
    _run_vault_stream(data_dir, warehouse, batch_bytes, "hubs", vault.HUBS)
    return vault_views.read_all_hubs(warehouse)


def order_vault_links(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Load the links between orders, users, products, restaurants and categories."""
    warehouse = Warehouse(spark, warehouse_dir)
    _run_vault_stream(data_dir, warehouse, batch_bytes, "links", vault.LINKS)
    return vault_views.read_all_links(warehouse)


def order_vault_satellites(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Load the order cost, order status and name satellites."""
    warehouse = Warehouse(spark, warehouse_dir)
    _run_vault_stream(data_dir, warehouse, batch_bytes, "satellites", vault.SATELLITES)
    return vault_views.read_all_satellites(warehouse)


def user_product_counters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Update the order counts per user and product."""
    return _run_counter_stream(
        data_dir, Warehouse(spark, warehouse_dir), batch_bytes, counters.USER_PRODUCTS
    )


def user_category_counters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Update the order counts per user and product category."""
    return _run_counter_stream(
        data_dir, Warehouse(spark, warehouse_dir), batch_bytes, counters.USER_CATEGORIES
    )


def restaurant_category_counters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Update the order counts per restaurant and product category."""
    return _run_counter_stream(
        data_dir,
        Warehouse(spark, warehouse_dir),
        batch_bytes,
        counters.RESTAURANT_CATEGORIES,
    )


def restaurant_hourly_orders_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = StreamOptions.batch_bytes,
) -> DataFrame:
    """Update each restaurant's hourly order counts and revenue as orders change status."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_hourly_metrics_stream(
        LandedTopic(data_dir, "orders"), warehouse, StreamOptions(batch_bytes)
    )
    return warehouse.read(HOURLY_METRICS_TABLE)


def message_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all order and campaign messages, and quarantine invalid ones with their raw value and rejection reason."""
    validated_by_topic = {
        "orders": _read_validated_orders(spark, data_dir),
        "promos": CAMPAIGN_FORMAT.read(LandedTopic(data_dir, "promos").read(spark)),
    }
    rejected_orders, rejected_promos = (
        get_rejected_messages(messages).selectExpr(
            "msg_offset", f"'{topic}' AS topic", "reason", "msg_value"
        )
        for topic, messages in validated_by_topic.items()
    )
    return Warehouse(spark, warehouse_dir).refresh(
        "orders/quarantine/all_topics", rejected_orders.union(rejected_promos)
    )


def vault_current_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the order-related vault tables and return the current state of each order."""
    warehouse = Warehouse(spark, warehouse_dir)
    _run_vault_stream(
        data_dir,
        warehouse,
        StreamOptions.batch_bytes,
        "current_orders",
        vault_views.CURRENT_ORDER_TABLES,
    )
    return vault_views.build_current_orders(warehouse)


def restaurant_top_products(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most ordered products per restaurant and month."""
    return dishes.rank_top_products(
        get_valid_messages(_read_validated_orders(spark, data_dir)), top_n
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: datetime = datetime(2022, 5, 1),
    top_n: int = 10,
) -> DataFrame:
    """Recommend products for each user, training on the orders placed before ``train_cutoff``."""
    orders = get_valid_messages(
        RAW_ORDER_FORMAT.read(LandedTopic(data_dir, "orders").read(spark))
    )
    return dishes.recommend_products(orders, train_cutoff, top_n)


def _create_catalog(spark: SparkSession, data_dir: str) -> ReferenceCatalog:
    return ReferenceCatalog(
        spark, lambda: read_raw(spark, data_dir, "source_documents")
    )


def _read_validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _create_catalog(spark, data_dir).check(
        LandedTopic(data_dir, "orders").read(spark)
    )


def _run_order_stream(
    data_dir: str,
    warehouse: Warehouse,
    batch_bytes: int,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
) -> None:
    source = LandedTopic(data_dir, "orders")
    catalog = _create_catalog(warehouse.spark, data_dir)
    start_enriched_order_stream(
        source, catalog, warehouse, name, process_batch, StreamOptions(batch_bytes)
    )


def _run_vault_stream(
    data_dir: str,
    warehouse: Warehouse,
    batch_bytes: int,
    name: str,
    tables: Sequence[vault.VaultTable],
) -> None:
    def load_batch(orders: DataFrame, batch: MicroBatch) -> None:
        vault.load_tables(tables, orders, batch.warehouse)

    _run_order_stream(data_dir, warehouse, batch_bytes, name, load_batch)


def _run_counter_stream(
    data_dir: str,
    warehouse: Warehouse,
    batch_bytes: int,
    counter: counters.CounterTable,
) -> DataFrame:
    def update_counts(orders: DataFrame, batch: MicroBatch) -> None:
        counter.add(vault.order_reports(orders), batch)

    _run_order_stream(data_dir, warehouse, batch_bytes, counter.name, update_counts)
    return counter.read(warehouse)
