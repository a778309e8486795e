"""Sales star schema: insert-only dimensions, a calendar dimension, and the fact table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import (
    date_key,
    iso_week,
    month_start,
    timestamp_literal,
    week_start,
)
from martsmith.operators.columns import with_columns
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import insert_absent, replace_where
from martsmith.operators.skew import with_group_aggregates
from martsmith.plans.sales.staging import FILE_WATERMARK_KEY, FileSet
from martsmith.sources.layout import TableLayout
from martsmith.sources.scratch import materialize, materialize_if_needed
from martsmith.sources.table import Table
from martsmith.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """Dimension spec: ``table``, ``key``, name columns (``names``) and tie-breakers where the highest value wins (``greatest``)."""

    table: str
    key: str
    names: tuple[str, ...]
    greatest: tuple[str, ...] = ()

    def add_new_members(self, staged: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Insert new keys, one row per name variant in the earliest file containing the key, and return the dimension."""
        candidates = staged.where(f"{self.key} IS NOT NULL").select(
            self.key, *self.names, *self.greatest, "file_date"
        )
        earliest = latest_per_key(
            candidates,
            [self.key, *self.names],
            ["-unix_date(file_date)", *self.greatest],
        )
        name_variants = with_group_aggregates(
            materialize_if_needed(earliest, "spellings"),
            [self.key],
            first_file_date="min(file_date)",
        )
        table = warehouse.table(self.table)
        insert_absent(
            table,
            name_variants.where("file_date = first_file_date").drop("file_date"),
            [self.key],
        )
        return table.read()


CUSTOMERS = Dimension(
    "sales/d_customer",
    "customer_id",
    ("first_name", "last_name"),
    greatest=("city_id",),
)
ITEMS = Dimension("sales/d_item", "item_id", ("item_name",))
CITIES = Dimension("sales/d_city", "city_id", ("city_name",))

FACT_SOURCE_COLUMNS = (
    "date_time",
    "item_id",
    "customer_id",
    "city_id",
    "quantity",
    "payment_amount",
)


def build_sales_facts(staged: DataFrame) -> DataFrame:
    """Build fact rows from lines with a timestamp, negating refund amounts. ``file_date`` identifies the source file."""
    return staged.where("date_time IS NOT NULL").selectExpr(
        "line_no",
        f"{date_key('date_time')} AS date_id",
        "item_id",
        "customer_id",
        "city_id",
        "quantity",
        "if(status = 'refunded', -payment_amount, payment_amount) AS payment_amount",
        "status",
        "file_date",
    )


def get_fact_table(warehouse: Warehouse) -> Table:
    """Return the sales fact table, partitioned by sale date."""
    return warehouse.table("sales/f_sales", TableLayout(partition_by=["date_id"]))


def select_lines_for_date_range(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the sales lines in a date range, plus lines with the same ``file_date`` and ``id``, which may supersede them."""
    start_ts = timestamp_literal(datetime.combine(start_date, time.min))
    end_ts = timestamp_literal(datetime.combine(end_date, time.max))
    lines_in_range = lines.where(f"date_time >= {start_ts} AND date_time <= {end_ts}")
    sale_keys = materialize(
        lines_in_range.select("file_date", "id").distinct(), "sale-numbers"
    )
    candidate_lines = lines.where(FileSet.of(sale_keys).condition)
    return candidate_lines.join(
        sale_keys.toDF("day", "number"),
        F.expr("file_date = day AND id <=> number"),
        "left_semi",
    )


def overwrite_fact_partitions(
    fact_table: Table,
    staged: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Overwrite the fact partitions in a sale date range, regardless of source file. Other partitions are unchanged."""
    start_key, end_key = (
        day.year * 10000 + day.month * 100 + day.day for day in (start_date, end_date)
    )
    partition_filter = f"date_id BETWEEN {start_key} AND {end_key}"
    replace_where(
        fact_table,
        partition_filter,
        build_sales_facts(staged).where(partition_filter),
        {FILE_WATERMARK_KEY: date.max.isoformat()},
    )


def build_calendar(lines: DataFrame) -> DataFrame:
    """Build one row per day of each month with sales, including the date key and week used by the facts."""
    months = (
        lines.where("date_time IS NOT NULL")
        .selectExpr(f"{month_start('date_time')} AS month")
        .distinct()
    )
    return with_columns(
        months, day="explode(sequence(month, last_day(month)))"
    ).selectExpr(
        f"{date_key('day')} AS date_id",
        "day AS date_actual",
        f"{iso_week('day')} AS iso_week",
        f"{week_start('day')} AS week",
        "month",
        "weekday(day) + 1 AS day_of_week",
    )
