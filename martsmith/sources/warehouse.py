"""The root folder for a job's tables, published marts and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith.parallel import run_concurrently
from martsmith.sources.files import Folder, TemporaryFolder
from martsmith.sources.layout import TableLayout
from martsmith.sources.scratch import new_scratch_path
from martsmith.sources.table import Table

# Previous versions of refreshed tables are moved here for a retention job to clean up.
SUPERSEDED_DIR = "_superseded"


class Warehouse:
    """Named tables stored under ``root``. The root defaults to scratch space, which is useful for trial runs.

    Fully refreshed tables are plain Parquet folders. Incrementally merged tables use `Table`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return self.path(f"checkpoints/{stream_name}")

    def table(self, name: str, layout: TableLayout = TableLayout()) -> Table:
        """Open the latest version of an incrementally updated table."""
        return Table(self.spark, self.path(name), layout)

    def read(self, name: str) -> DataFrame:
        """Read either a versioned `Table` or a plain Parquet table."""
        table = self.table(name)
        return (
            table.read() if table.exists else self.spark.read.parquet(self.path(name))
        )

    def refresh(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite a plain table with ``df`` and read it back. On failure, the table is left unchanged."""
        with self.edition() as staged:
            staged.write(name, df, layout)
        return staged.read(name)

    def refresh_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Refresh several independent tables concurrently."""
        writes = [partial(self.refresh, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    @contextmanager
    def edition(self) -> Iterator[StagedRefresh]:
        """Stage plain tables for write-audit-publish. They replace the published tables only if the block succeeds."""
        staging_folder = TemporaryFolder(self.spark, self.path("_drafts"), "edition")
        try:
            staged = StagedRefresh(self.spark, staging_folder.path)
            yield staged
            staged.move_into(self)
        finally:
            staging_folder.remove()

    def publish(self, mart: str, run_date: date, df: DataFrame) -> DataFrame:
        """Overwrite a mart's partition for ``run_date``, leaving its other partitions unchanged."""
        return self.refresh(f"{mart}/date={run_date.isoformat()}", df)


class StagedRefresh(Warehouse):
    """Staged data for plain tables. Publishing invalidates DataFrames read earlier; call `read` again afterwards."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._schemas: dict[str, StructType] = {}

    def read(self, name: str) -> DataFrame:
        schema = self._schemas[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)

    def refresh(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        self.write(name, df, layout)
        return self.read(name)

    def write(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Like `refresh`, but skips reading the table back, which would list every partition."""
        layout.writer(df).save(self.path(name))
        self._schemas[name] = df.schema

    def move_into(self, warehouse: Warehouse) -> None:
        """Publish the staged tables by renaming their folders, in table name order."""
        folder = Folder(self.spark, warehouse.root)
        staging_path = self.root.removeprefix(f"{warehouse.root}/")
        for name in sorted(self._schemas):
            backup_path = f"{SUPERSEDED_DIR}/{staging_path.rpartition('/')[2]}/{name}"
            if folder.exists(name):
                folder.publish(name, backup_path)
            try:
                folder.publish(f"{staging_path}/{name}", name)
            except Exception:
                if folder.exists(backup_path):
                    folder.publish(backup_path, name)
                raise
        self.root = warehouse.root
