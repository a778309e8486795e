"""Entry points for the customer scoring jobs, which read ``shop_orders`` and ``order_status_log`` from ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martsmith.parallel import run_concurrently
from martsmith.plans import DEFAULT_RUN_DATE
from martsmith.plans.rfm import scores
from martsmith.plans.rfm.clusters import cluster_customers
from martsmith.plans.rfm.orders import violations, with_latest_status
from martsmith.sources.raw import register_raw_view, read_raw
from martsmith.sources.warehouse import Warehouse


def orders_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their latest logged status, and create or replace the temp view ``analysis_orders``.

    Both source tables are also registered as views.
    """
    orders = register_raw_view(spark, data_dir, "shop_orders", "analysis_shop_orders")
    status_log = register_raw_view(
        spark, data_dir, "order_status_log", "analysis_order_status_log"
    )
    with_latest_status(orders, status_log).createOrReplaceTempView("analysis_orders")
    return spark.table("analysis_orders")


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    group_size: int | None = None,
) -> DataFrame:
    """Score customers, ranking by order status and then by each metric; write the segments and three score tables."""
    scored = scores.scores_by_status(
        _read_orders_with_status(spark, data_dir), group_size=group_size
    )
    with Warehouse(spark, warehouse_dir).edition() as edition:
        segments = edition.refresh("rfm/segments", scored)
        score_tables = {
            f"rfm/{name}": segments.select("user_id", name) for name in scores.METRICS
        }
        run_concurrently(
            spark,
            lambda: scores.validate_segments(segments),
            lambda: edition.refresh_all(score_tables),
        )
    return edition.read("rfm/segments")


def rfm_segments_closed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    group_size: int | None = None,
) -> DataFrame:
    """Score customers on closed orders only and write the segments."""
    scored = scores.compute_closed_order_scores(
        _read_orders_with_status(spark, data_dir), group_size=group_size
    )
    with Warehouse(spark, warehouse_dir).edition() as edition:
        scores.validate_segments(edition.refresh("rfm/closed_segments", scored))
    return edition.read("rfm/closed_segments")


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers on closed orders using approximate quintiles, so tied customers get the same score."""
    return scores.compute_approximate_scores(_read_orders_with_status(spark, data_dir))


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster customers into five segments with k-means."""
    return cluster_customers(read_raw(spark, data_dir, "shop_orders"), as_of)


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and compute the cumulative share of revenue."""
    return scores.rank_customers_by_spend(read_raw(spark, data_dir, "shop_orders"))


def shop_orders_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run null, range, sum and foreign key checks on the orders and status log, and write the violations."""
    violations_df = violations(
        read_raw(spark, data_dir, "shop_orders"),
        read_raw(spark, data_dir, "order_status_log"),
    )
    return Warehouse(spark, warehouse_dir).refresh("rfm/violations", violations_df)


def _read_orders_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_latest_status(
        read_raw(spark, data_dir, "shop_orders"),
        read_raw(spark, data_dir, "order_status_log"),
    )
