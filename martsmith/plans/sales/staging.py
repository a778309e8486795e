"""Ingest the daily sales files into the staging table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.columns import with_columns
from martsmith.operators.latest import first_per_key
from martsmith.operators.merge import replace_where
from martsmith.parallel import run_concurrently
from martsmith.sizing import collect_bounded
from martsmith.sources.delimited import (
    DelimitedFormat,
    get_valid_rows,
    get_corrupt_records,
)
from martsmith.sources.layout import TableLayout
from martsmith.sources.scratch import materialize
from martsmith.sources.table import Table
from martsmith.sources.warehouse import Warehouse

STAGING_TABLE = "sales/stg_order_log"
REJECTS_TABLE = "sales/stg_order_log_rejects"
FILE_WATERMARK_KEY = "newest_file"

# Files that predate refunds have no status column; all of their orders were shipped.
DEFAULT_STATUS = "shipped"

SALES_FILE_FORMAT = DelimitedFormat(
    """line_no bigint, id bigint, date_time timestamp_ntz, city_id bigint, city_name string, customer_id bigint,
    first_name string, last_name string, item_id bigint, item_name string, quantity bigint,
    payment_amount decimal(14,2), status string""",
    added_later=1,
)


@dataclass(frozen=True)
class FileSet:
    """The files in a single load, with line counts keyed by ``file_date``."""

    lines_read: dict[date, int]

    @classmethod
    def of(cls, lines: DataFrame) -> FileSet:
        return cls(dict(sorted(collect_bounded(lines.groupBy("file_date").count()))))

    @property
    def condition(self) -> str:
        """SQL predicate matching the rows loaded from these files."""
        date_literals = ", ".join(
            f"DATE '{file_date}'" for file_date in self.lines_read
        )
        return f"file_date IN ({date_literals})" if date_literals else "false"

    def may_be_in(self, table: Table) -> bool:
        """Return whether any file is dated at or before the ``table`` watermark. False for a typical daily load."""
        return any(
            file_date <= get_file_watermark(table) for file_date in self.lines_read
        )

    def swap_into(self, table: Table, df: DataFrame) -> str:
        """Write ``df``, replacing any rows previously loaded from these files, and return the written path."""
        progress = {
            FILE_WATERMARK_KEY: max(
                [get_file_watermark(table), *self.lines_read]
            ).isoformat()
        }
        if self.may_be_in(table):
            return replace_where(table, self.condition, df, progress)
        return table.append(df, progress)


def get_file_watermark(table: Table) -> date:
    """Return the high watermark of ``table``: an upper bound on the file dates loaded into it."""
    return date.fromisoformat(
        table.progress.get(FILE_WATERMARK_KEY, date.min.isoformat())
    )


def build_staged_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by sale ID within each file, keeping the first line, and fill null statuses with the default.

    Sale IDs restart in every file, so the ``id`` column is dropped.
    """
    deduplicated = first_per_key(lines, ["file_date", "id"], ["line_no"]).drop("id")
    other_columns = (
        name for name in deduplicated.columns if name not in ("line_no", "file_date")
    )
    return with_columns(
        deduplicated.select("line_no", "file_date", *other_columns),
        status=f"coalesce(status, '{DEFAULT_STATUS}')",
    )


def stage(lines: DataFrame, files: FileSet, warehouse: Warehouse) -> DataFrame:
    """Write ``lines`` to the staging table, replacing any previous load of ``files``, and return the staged rows."""
    table = warehouse.table(STAGING_TABLE, TableLayout(sort_by=["file_date"]))
    written_path = files.swap_into(table, build_staged_lines(lines))
    return table.read([written_path]).where(files.condition)


def read_files(
    spark: SparkSession, files_path: str, multi_line: bool = False
) -> DataFrame:
    """Read the sales files in the ``file_date=`` partitions of ``files_path``.

    Large files are split across tasks unless ``multi_line`` is set to allow newlines in quoted values.
    """
    return replace(SALES_FILE_FORMAT, multi_line=multi_line).read(
        spark, files_path, "file_date date"
    )


def stage_files(
    files_path: str, warehouse: Warehouse, multi_line: bool = False
) -> DataFrame:
    """Stage the files in the ``file_date=`` partitions of ``files_path`` and return the full staging table.

    Corrupt records are written to `REJECTS_TABLE`.
    """
    lines = materialize(
        read_files(warehouse.spark, files_path, multi_line), "sales-lines"
    )
    files = FileSet.of(lines)
    run_concurrently(
        warehouse.spark,
        lambda: stage(get_valid_rows(lines), files, warehouse),
        lambda: files.swap_into(
            warehouse.table(REJECTS_TABLE), get_corrupt_records(lines, "file_date")
        ),
    )
    return warehouse.read(STAGING_TABLE)
