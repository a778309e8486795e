"""Run a checkpointed streaming query through a micro-batch loader."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.sources.scratch import scratch_scope
from martsmith.sources.table import Progress, Table
from martsmith.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger settings for a stream.

    File sources read about ``batch_bytes`` per batch and brokers ``batch_messages``. If ``every`` sets a trigger
    interval, such as ``"25 seconds"``, the query runs until stopped; otherwise it ends once it has caught up.
    """

    batch_bytes: int = 256 * 2**30
    batch_messages: int = 10_000_000
    every: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. After a restart, Spark replays an unfinished batch with the same batch ID (``number``)."""

    rows: DataFrame
    stream_id: str
    number: int
    warehouse: Warehouse

    @property
    def label(self) -> str:
        """An identifier for this batch that is unique across all streams."""
        return f"{self.number:010d}-{self.stream_id}"

    @property
    def receipt(self) -> Progress:
        """The progress marker that a table commits along with this batch's data."""
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.progress.get(f"stream {self.stream_id}", -1) >= self.number

    def append_once(self, table_name: str, df: DataFrame) -> None:
        """Append to a warehouse table idempotently, skipping the write if this batch is already committed."""
        table = self.warehouse.table(table_name)
        if not self.is_in(table):
            table.append(df, self.receipt)


@dataclass(frozen=True)
class StreamingService:
    """A chain of long-running queries, each feeding the next. Both methods raise if any query fails."""

    streams: list[StreamingQuery]

    def catch_up(self) -> None:
        """Block until every query has processed all data received so far."""
        for query in self.streams:
            # The first call may return after a trigger that started before the last message arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def run_until(self, should_stop: Callable[[], bool]) -> None:
        """Poll ``should_stop`` every few seconds and catch up once it is true. Returns early if any query stops."""
        while not should_stop():
            if any(query.awaitTermination(timeout=1) for query in self.streams):
                return
        self.catch_up()


def run_stream(
    df: DataFrame,
    loader: Callable[[MicroBatch], None],
    warehouse: Warehouse,
    name: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Pass each micro-batch of ``df`` to ``loader``, resuming from the checkpoint for ``name``.

    With a trigger interval, return the running query immediately. Otherwise, block until it has caught up.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query ID is stored in the checkpoint: it survives restarts, and a new checkpoint gets a new ID.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            loader(
                MicroBatch(
                    batch_df, stream_id, batch_id, Warehouse(spark, warehouse.root)
                )
            )

    writer = df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", warehouse.checkpoint(name)).start()
    if not options.every:
        query.awaitTermination()
    return query
