"""Test helpers for building small inputs and injecting failures."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.sources.files import Folder
from martsmith.sources.raw import SCHEMAS
from martsmith.sources.warehouse import Warehouse

ts = datetime.fromisoformat


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def row_multiset(rows: DataFrame | Sequence[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, for comparisons that ignore order but not duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.selectExpr(*columns or "*").collect()
    return Counter(tuple(row) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every write to a table, topic or scratch storage within the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capturing_write(df: DataFrame) -> DataFrameWriter:
        plans.append(get_physical_plan(df))
        return original_write(df)

    with mock.patch.object(df_class, "write", property(capturing_write)):
        yield plans


class SourceTables:
    """A directory of source tables. Each append writes one new Parquet file."""

    def __init__(self, root: Path):
        self.root = root
        self.dir = str(root)
        self._rows: Counter = Counter()

    def add(self, table: str, rows: Sequence[Mapping | tuple] | pa.Table) -> None:
        """Append rows given as an Arrow table, tuples or mappings. Missing columns default to null."""
        if not isinstance(rows, pa.Table):
            schema = StructType.fromDDL(SCHEMAS[table])
            records = [
                row if isinstance(row, Mapping) else dict(zip(schema.names, row))
                for row in rows
            ]
            rows = pa.Table.from_pylist(records, to_arrow_schema(schema))
        table_dir = self.root / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        )
        self._rows[table] += len(rows)

    def add_documents(self, *documents: tuple[str, str, str, object]) -> None:
        """Append document versions given as (collection, object id, update time, content) tuples."""
        numbered = enumerate(documents, self._rows["source_documents"] + 1)
        rows = [
            (n, collection, object_id, ts(updated), _to_json_string(value))
            for n, (collection, object_id, updated, value) in numbered
        ]
        self.add("source_documents", rows)

    def add_messages(
        self,
        topic: str,
        messages: Mapping[int, object],
        received: str = "2022-03-01 12:00",
    ) -> None:
        """Append broker messages from a mapping of offset to payload."""
        self.add(
            "broker_messages",
            [
                (offset, topic, ts(received), _to_json_string(value))
                for offset, value in messages.items()
            ],
        )

    def copy(self, data_dir: str, *tables: str) -> None:
        for table in tables:
            self.add(table, pq.read_table(f"{data_dir}/{table}.parquet"))


def split_round_robin(data_dir: str, table: str, num_splits: int) -> list[pa.Table]:
    """Split a table round-robin, so that the splits overlap in time."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return [
        rows.take(list(range(offset, len(rows), num_splits)))
        for offset in range(num_splits)
    ]


@contextmanager
def override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def fail_before_commit(name: str) -> Iterator[None]:
    """Inject a failure just before the commit to table or topic ``name``, and assert that the block raises it."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, staged_name: str, final_name: str) -> None:
        if folder.path.endswith(name):
            raise OSError("power cut")
        original_publish(folder, staged_name, final_name)

    with mock.patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def force_last_batch_replay(warehouse: Warehouse) -> None:
    """Make every stream replay its last micro-batch, as if it had crashed just before the checkpoint commit."""
    commit_dirs = list(Path(warehouse.root, "checkpoints").rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()


def _to_json_string(value: object) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False)
    )
