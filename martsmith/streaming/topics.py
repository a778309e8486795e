"""Message topics backed by a Kafka broker, a folder, or a landing table of consumed messages.

In every backend, messages have ``msg_offset`` (higher is later), ``received_at`` and the JSON payload
``msg_value``. A message produced by a job inherits the offset and arrival time of its source message.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.times import to_utc_time
from martsmith.sources.files import Folder
from martsmith.sources.raw import read_raw, stream_raw
from martsmith.streaming.runner import StreamOptions

MESSAGE_SCHEMA = "msg_offset bigint, received_at timestamp_ntz, msg_value string"
MESSAGE_COLUMNS = ("msg_offset", "received_at", "msg_value")

MAX_KAFKA_PARTITIONS = 2**16


class MessageSource(Protocol):
    def stream(self, spark: SparkSession, stream_options: StreamOptions) -> DataFrame:
        """Stream the topic's messages from the beginning, in bounded micro-batches."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic as a batch."""


class Topic(MessageSource, Protocol):
    def publish(self, messages: DataFrame, batch_label: str) -> None:
        """Publish one batch of messages. Related messages share a ``msg_key``."""


@dataclass(frozen=True)
class LandedTopic:
    """A single topic in the ``broker_messages`` source table."""

    data_dir: str
    name: str

    def stream(self, spark: SparkSession, stream_options: StreamOptions) -> DataFrame:
        return self._own(
            stream_raw(
                spark, self.data_dir, "broker_messages", stream_options.batch_bytes
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own(read_raw(spark, self.data_dir, "broker_messages"))

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.where(F.col("topic") == self.name).select(*MESSAGE_COLUMNS)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, one folder per batch. Requires a file system with atomic folder renames.

    Publishing a batch is atomic and idempotent.
    """

    path: str

    def stream(self, spark: SparkSession, stream_options: StreamOptions) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", stream_options.batch_bytes
        )
        return reader.parquet(f"{self.path}/batch-*")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.path}/batch-*")

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        folder = Folder(messages.sparkSession, self.path)
        if not folder.exists(f"batch-{batch_label}"):
            staging_path = f"_drafts/{uuid4().hex}"
            messages.select(*MESSAGE_COLUMNS).write.parquet(
                f"{folder.path}/{staging_path}"
            )
            folder.publish(staging_path, f"batch-{batch_label}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are connector options, such as ``kafka.bootstrap.servers`` and the SASL settings.

    Spark's Kafka sink is at-least-once. A redelivered message carries the same ``msg_offset``
    header, so downstream stages recognize it as a duplicate.
    """

    name: str
    options: Mapping[str, str] = field(repr=False)

    def stream(self, spark: SparkSession, stream_options: StreamOptions) -> DataFrame:
        settings = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": stream_options.batch_messages,
            **self.options,
        }
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, includeHeaders=True, **settings
        )
        return from_kafka_records(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(
            subscribe=self.name, includeHeaders=True, **self.options
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        to_kafka_records(messages).write.format("kafka").mode("append").options(
            topic=self.name, **self.options
        ).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the source message's offset and arrival time in the headers."""
    headers = ", ".join(
        f"struct('{name}' AS key, cast(cast({name} AS string) AS binary) AS value)"
        for name in ("msg_offset", "received_at")
    )
    return messages.selectExpr(
        "msg_key AS key", "msg_value AS value", f"array({headers}) AS headers"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without headers, the derived offset preserves per-partition order."""

    def build_header_expr(name: str, dtype: str) -> str:
        return f"try_cast(cast(get(filter(headers, header -> header.key = '{name}'), 0).value AS string) AS {dtype})"

    arrival_time = to_utc_time("`timestamp`")
    return records.selectExpr(
        f"coalesce({build_header_expr('msg_offset', 'bigint')}, `offset` * {MAX_KAFKA_PARTITIONS} + `partition`) AS msg_offset",
        f"coalesce({build_header_expr('received_at', 'timestamp_ntz')}, {arrival_time}) AS received_at",
        "cast(value AS string) AS msg_value",
    )
