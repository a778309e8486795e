"""Daily load of sales files into staging, dimensions, facts and the retention mart.

Every step is idempotent and the file log is written last, so a run that fails at any point can be
recovered by rerunning it.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from martsmith.functions.times import date_key
from martsmith.operators.columns import aggregate_by
from martsmith.operators.merge import replace_where
from martsmith.parallel import run_concurrently
from martsmith.plans.sales.retention import (
    FACT_WEEK_EXPR,
    RETENTION_MART,
    compute_weekly_retention,
)
from martsmith.plans.sales.staging import (
    REJECTS_TABLE,
    STAGING_TABLE,
    FileSet,
    get_file_watermark,
    stage,
)
from martsmith.plans.sales.star import (
    CITIES,
    CUSTOMERS,
    ITEMS,
    get_fact_table,
    build_sales_facts,
)
from martsmith.sizing import collect_bounded
from martsmith.sources.delimited import get_valid_rows, get_corrupt_records
from martsmith.sources.scratch import materialize
from martsmith.sources.table import Table
from martsmith.sources.warehouse import Warehouse

FILE_LOG_TABLE = "sales/loaded_files"
FILE_LOG_SCHEMA = pa.schema({"file_date": pa.date32(), "lines_read": pa.int64()})


def run_daily_load(
    lines: DataFrame,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date = date.max,
) -> None:
    """Load the files for a range of run dates in one batch; without ``first_day``, load all pending files.

    Pending files include late arrivals. If ``lines`` comes directly from `read_files`, it is materialized
    to avoid reparsing, and corrupt records are written to `REJECTS_TABLE`.
    """
    file_log = warehouse.table(FILE_LOG_TABLE)
    load_predicate = (
        f"file_date >= DATE '{first_day}'"
        if first_day
        else _build_unloaded_files_predicate(file_log)
    )
    lines, is_raw_csv = (
        lines.where(load_predicate).where(f"file_date <= DATE '{last_day}'"),
        "unreadable_line" in lines.columns,
    )
    if is_raw_csv:
        lines = materialize(lines, "sales-lines")
    files = FileSet.of(lines)
    if file_log.exists and not files.lines_read:
        return
    if is_raw_csv:
        files.swap_into(
            warehouse.table(REJECTS_TABLE), get_corrupt_records(lines, "file_date")
        )
        lines = get_valid_rows(lines)

    staged = stage(lines, files, warehouse)
    dimension_tasks = [
        partial(dimension.add_new_members, staged, warehouse)
        for dimension in (CUSTOMERS, ITEMS, CITIES)
    ]
    affected_weeks, *_ = run_concurrently(
        warehouse.spark,
        lambda: _collect_affected_weeks(build_sales_facts(staged)),
        *dimension_tasks,
    )
    _load_facts_and_mart(build_sales_facts(staged), affected_weeks, files, warehouse)

    line_counts = pa.table(
        [list(files.lines_read), list(files.lines_read.values())],
        schema=FILE_LOG_SCHEMA,
    )
    files.swap_into(file_log, warehouse.spark.createDataFrame(line_counts).coalesce(1))


def get_last_loaded_date(warehouse: Warehouse) -> date:
    """Return the latest run date whose file was fully loaded."""
    return get_file_watermark(warehouse.table(FILE_LOG_TABLE))


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts and the net amount for each loaded file, computed from the stored tables."""
    metric_sources = {
        "lines_read": warehouse.read(FILE_LOG_TABLE),
        "lines_staged": warehouse.read(STAGING_TABLE).selectExpr(
            "file_date", "1 AS lines_staged"
        ),
        **{
            name: warehouse.read(dimension.table)
            .select("first_file_date", dimension.key)
            .distinct()
            .selectExpr("first_file_date AS file_date", f"1 AS {name}")
            for name, dimension in (
                ("new_customers", CUSTOMERS),
                ("new_items", ITEMS),
                ("new_cities", CITIES),
            )
        },
    }
    facts = (
        get_fact_table(warehouse)
        .read()
        .select("file_date", "date_id", "payment_amount")
    )
    return aggregate_by(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            metric_sources.values(),
            facts,
        ),
        ["file_date"],
        **{name: f"coalesce(sum({name}), 0)" for name in metric_sources},
        fact_rows="count(date_id)",
        late_rows=f"count_if(date_id < {date_key('file_date')})",
        net_amount="cast(coalesce(sum(payment_amount), 0) AS decimal(18,2))",
    )


def _build_unloaded_files_predicate(file_log: Table) -> str:
    """Build a predicate matching files missing from the log. It uses date ranges so the scan can skip loaded files."""
    loaded_dates = (
        {day for (day,) in collect_bounded(file_log.read().select("file_date"))}
        if file_log.exists
        else set()
    )
    if not loaded_dates:
        return "true"
    min_date = min(loaded_dates)
    max_date = max(loaded_dates)
    missing_dates = {
        min_date + timedelta(days=offset)
        for offset in range((max_date - min_date).days)
    } - loaded_dates
    return f"file_date < DATE '{min_date}' OR file_date > DATE '{max_date}' OR {FileSet(dict.fromkeys(missing_dates, 0)).condition}"


def _load_facts_and_mart(
    new_facts: DataFrame, affected_weeks: set[str], files: FileSet, warehouse: Warehouse
) -> None:
    """Replace the files' facts, storing each under its sale date, and rebuild the mart for the affected weeks."""
    fact_table = get_fact_table(warehouse)
    mart = warehouse.table(RETENTION_MART)
    # Any week may be stale if a run stopped between the two commits or another job loaded the fact table.
    is_mart_current = mart.progress.get("fact_version", 0) == fact_table.version
    if files.may_be_in(fact_table):
        affected_weeks = affected_weeks | _collect_affected_weeks(
            fact_table.read().where(files.condition)
        )
    files.swap_into(fact_table, new_facts)

    week_literals = ", ".join(f"'{week}'" for week in sorted(affected_weeks)) or "NULL"
    progress = {"fact_version": fact_table.version}
    if is_mart_current:
        updated_retention = compute_weekly_retention(
            fact_table.read().where(f"{FACT_WEEK_EXPR} IN ({week_literals})")
        )
        replace_where(
            mart, f"period_id IN ({week_literals})", updated_retention, progress
        )
    else:
        mart.replace(compute_weekly_retention(fact_table.read()), progress)


def _collect_affected_weeks(facts: DataFrame) -> set[str]:
    date_ids = facts.select("date_id").distinct()
    return {week for (week,) in collect_bounded(date_ids.selectExpr(FACT_WEEK_EXPR))}
