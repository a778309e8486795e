"""Partitioning and sort order for table writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter

from martsmith.sizing import fits_single_task

FILES_PER_TASK = 16


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioned by ``partition_by``, with each file sorted by ``sort_by``.

    With ``regroup``, rows are shuffled by the partition columns before writing to avoid small files. The
    shuffle is unnecessary for a table with only one or two partitions per load.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    regroup: bool = True

    def fitted_to(self, df: DataFrame) -> TableLayout:
        """Return this layout with the shuffle disabled if each task of ``df`` covers only a few table partitions.

        This applies to sources already ordered by a partition column. The check reads only the partition columns.
        """
        if fits_single_task(df):
            return self
        task_parts = df.selectExpr(
            "spark_partition_id() AS task",
            f"struct({', '.join(self.partition_by)}) AS part",
        )
        counts = task_parts.distinct().selectExpr(
            "count(*)", "count(DISTINCT task)", "count(DISTINCT part)"
        )
        num_files, num_tasks, num_partitions = counts.first()
        return replace(
            self, regroup=num_files > num_partitions + FILES_PER_TASK * num_tasks
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by and self.regroup:
            df = self._regrouped(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return (
            df.write.format("parquet")
            .partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "static")
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        if fits_single_task(df):
            # Opening files dominates the cost of writing a small table, so use all cores.
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, *self.partition_by
            )
        # Unlike a plain repartition, rebalance splits skewed partitions that are too large for one task.
        return df.hint("rebalance", *self.partition_by)
