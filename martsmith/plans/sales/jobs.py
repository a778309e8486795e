"""Entry points for the sales warehouse jobs. Most read the order lines in ``user_order_log`` from ``data_dir``."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martsmith.parallel import run_concurrently
from martsmith.plans.sales import daily, retention, star
from martsmith.plans.sales.staging import read_files, build_staged_lines
from martsmith.sources.raw import read_raw
from martsmith.sources.scratch import materialize_if_needed
from martsmith.sources.warehouse import Warehouse


def sales_daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Run the daily load for a range of run dates (default: all pending) and return a report on every loaded file."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily.run_daily_load(
        _read_order_lines(spark, data_dir), warehouse, first_day, last_day
    )
    return daily.build_load_report(warehouse)


def sales_files_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load new CSV files from the ``file_date=`` partitions of ``data_dir`` and update the retention mart.

    Returns the mart with each row's revision status for this run. Set ``multi_line`` if values may contain newlines.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    previous_mart = warehouse.table(retention.RETENTION_MART)
    daily.run_daily_load(read_files(spark, data_dir, multi_line), warehouse)
    mart = warehouse.read(retention.RETENTION_MART)
    return retention.with_revision_status(
        mart, previous_mart.read() if previous_mart.exists else mart.limit(0)
    )


def sales_customer_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new customers into the customer dimension."""
    staged = _read_staged_lines(
        spark, data_dir, "customer_id", "first_name", "last_name", "city_id"
    )
    return star.CUSTOMERS.add_new_members(staged, Warehouse(spark, warehouse_dir))


def sales_city_item_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new cities and items into their dimensions and return the members of both."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged = materialize_if_needed(
        _read_staged_lines(
            spark, data_dir, "city_id", "city_name", "item_id", "item_name"
        ),
        "staged",
    )

    def load_dimension(label: str, dimension: star.Dimension) -> DataFrame:
        members = dimension.add_new_members(staged, warehouse).toDF(
            "member_id", "member_name", "first_file_date"
        )
        return members.selectExpr(f"'{label}' AS dimension", "*")

    cities, items = run_concurrently(
        spark,
        partial(load_dimension, "city", star.CITIES),
        partial(load_dimension, "item", star.ITEMS),
    )
    return cities.unionByName(items)


def sales_calendar(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the calendar dimension referenced by the fact table's ``date_id``."""
    return Warehouse(spark, warehouse_dir).refresh(
        "sales/d_calendar", star.build_calendar(_read_order_lines(spark, data_dir))
    )


def sales_fact_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load facts for the sale date ``first_day``, for the range from it to ``last_day``, or by default for all dates."""
    fact_table = star.get_fact_table(Warehouse(spark, warehouse_dir))
    lines = _read_order_lines(spark, data_dir)
    date_range = (first_day or date.min, last_day or first_day or date.max)
    if first_day or last_day:
        lines = star.select_lines_for_date_range(lines, *date_range)
    star.overwrite_fact_partitions(
        fact_table, _prune_and_stage(lines, *star.FACT_SOURCE_COLUMNS), *date_range
    )
    return fact_table.read().drop("file_date")


def customer_retention_weekly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the weekly retention mart from the raw order lines."""
    mart = Warehouse(spark, warehouse_dir).table(retention.RETENTION_MART)
    facts = star.build_sales_facts(
        _read_staged_lines(spark, data_dir, *star.FACT_SOURCE_COLUMNS)
    )
    mart.replace(retention.compute_weekly_retention(facts), {"fact_version": None})
    return mart.read()


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    return retention.compute_cohort_retention(
        _read_staged_lines(
            spark, data_dir, "customer_id", "date_time", "payment_amount"
        )
    )


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "user_order_log")


def _read_staged_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _prune_and_stage(_read_order_lines(spark, data_dir), *columns)


def _prune_and_stage(lines: DataFrame, *columns: str) -> DataFrame:
    """Prune to ``columns`` before building staged lines, as Catalyst can't prune inside the deduplication struct."""
    return build_staged_lines(
        lines.select("line_no", "file_date", "id", "status", *columns)
    )
