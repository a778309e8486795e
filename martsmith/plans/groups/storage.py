"""File staging, age-based partitioning and compaction for the group log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.parallel import run_concurrently
from martsmith.sources.delimited import (
    DelimitedFormat,
    get_valid_rows,
    get_corrupt_records,
)
from martsmith.sources.layout import TableLayout
from martsmith.sources.raw import SCHEMAS
from martsmith.sources.scratch import materialize
from martsmith.sources.table import Table
from martsmith.sources.warehouse import Warehouse

LOG_FILE_FORMAT = DelimitedFormat(SCHEMAS["group_log"])
SORT_COLUMNS = ("group_id", "user_id")
PARTITION_COLUMNS = ("tier", "period_start")

# Rows stay in daily partitions for this many calendar months, and in monthly ones for this many years.
DAILY_TIER_MONTHS = 3
MONTHLY_TIER_YEARS = 2


def stage_log_files(input_path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the staging table with the files' valid rows and the reject table with their corrupt records."""
    parsed_lines = materialize(
        LOG_FILE_FORMAT.read(warehouse.spark, input_path), "group-log-lines"
    )
    group_log = with_columns(
        get_valid_rows(parsed_lines), event_date="cast(datetime AS date)"
    )
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.refresh(
            "groups/stg_log", group_log, TableLayout(sort_by=SORT_COLUMNS)
        ),
        lambda: warehouse.refresh(
            "groups/stg_log_rejects", get_corrupt_records(parsed_lines)
        ),
    )
    return staged


def get_tiered_log_table(warehouse: Warehouse) -> Table:
    """Return the long-term log table, partitioned by day, then month, then year as rows age."""
    return warehouse.table(
        "groups/tiered_log",
        TableLayout(partition_by=PARTITION_COLUMNS, sort_by=SORT_COLUMNS),
    )


def overwrite_tiered_log(table: Table, group_log: DataFrame, as_of: date) -> None:
    """Overwrite the table with ``group_log``, assigning partitions by each row's age on ``as_of``."""
    table.replace(
        with_columns(
            group_log, **_partition_expressions("cast(datetime AS date)", as_of)
        )
    )


def append_and_compact(
    table: Table, new_rows: DataFrame, batch_id: str, as_of: date
) -> DataFrame:
    """Append ``new_rows`` unless ``batch_id`` is already loaded, then compact partitions that are due by ``as_of``.

    Returns each partition's row count, the number of previous partitions it contains, and its action (new, kept or merged).
    """
    existing_rows = table.read() if table.exists else None
    if not table.progress.get(f"delivery {batch_id}"):
        table.append(
            with_columns(
                new_rows, **_partition_expressions("cast(datetime AS date)", as_of)
            ),
            {f"delivery {batch_id}": True},
        )
    compact_aged_partitions(table, as_of)

    old_partitions = (
        (table.read().limit(0) if existing_rows is None else existing_rows)
        .select(*PARTITION_COLUMNS)
        .distinct()
    )
    remapped_partitions = with_columns(
        old_partitions, old_tier="tier", **_partition_expressions("period_start", as_of)
    )
    combined = (
        table.read()
        .select(*PARTITION_COLUMNS)
        .unionByName(remapped_partitions, allowMissingColumns=True)
    )
    action_expr = "CASE WHEN count(old_tier) = 0 THEN 'new' WHEN any(old_tier = tier) THEN 'kept' ELSE 'merged' END"
    count_exprs = {
        "row_count": "count_if(old_tier IS NULL)",
        "old_partitions": "count(old_tier)",
    }
    return aggregate_by(
        combined, PARTITION_COLUMNS, **count_exprs, action=action_expr
    ).where("row_count > 0")


def compact_aged_partitions(table: Table, as_of: date) -> None:
    """Compact partitions that have aged into a coarser tier by ``as_of``. Other partitions are not rewritten."""
    target_tier_expr = _partition_expressions("period_start", as_of)["tier"]
    aged_files = table.files_holding(lambda df: df.where(f"tier != {target_tier_expr}"))
    if aged_files:
        table.replace_files(
            aged_files,
            with_columns(
                table.read(aged_files),
                **_partition_expressions("cast(datetime AS date)", as_of),
            ),
        )


def partition_sizes(table: Table) -> DataFrame:
    """Count the rows and distinct groups in each partition."""
    return aggregate_by(
        table.read(),
        PARTITION_COLUMNS,
        row_count="count(*)",
        group_count="count(DISTINCT group_id)",
    )


def _partition_expressions(date_expr: str, as_of: date) -> dict[str, str]:
    age_years = f"({as_of.year} - year({date_expr}))"
    is_yearly = f"{age_years} >= {MONTHLY_TIER_YEARS}"
    is_monthly = (
        f"{age_years} * 12 + {as_of.month} - month({date_expr}) >= {DAILY_TIER_MONTHS}"
    )
    return {
        "tier": f"""CASE WHEN {date_expr} IS NULL THEN 'undated'
            WHEN {is_yearly} THEN 'year' WHEN {is_monthly} THEN 'month' ELSE 'day' END""",
        "period_start": f"""CASE WHEN {is_yearly} THEN trunc({date_expr}, 'year')
            WHEN {is_monthly} THEN trunc({date_expr}, 'month') ELSE {date_expr} END""",
    }
