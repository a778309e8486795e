"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martsmith.sizing import fits_single_task
from martsmith.sources.files import TemporaryFolder

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = Lock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    return f"{_get_current_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so that they don't accumulate in a streaming job."""
    folder = TemporaryFolder(spark, _get_or_create_run_folder(spark), "batch")
    token = _scoped_scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, gives all downstream readers the same values and gives the planner an accurate size.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints each iteration to a scratch table, deleting the previous one once the new one is written."""

    def __init__(self, label: str):
        self._label = label
        self._newest: TemporaryFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        previous_folder = self._newest
        self._newest = TemporaryFolder(spark, _get_current_folder(spark), self._label)
        materialized = _write_and_reload(df, f"{self._newest.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return materialized


def materialize_if_needed(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for reuse, unless recomputing it is cheaper. ``df`` must be deterministic."""
    return df if fits_single_task(df) else materialize(df, label)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_scratch_folder.get() or _get_or_create_run_folder(spark)


def _get_or_create_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = TemporaryFolder(
                spark, checkpoint_dir, "martsmith"
            ).path
        return _run_folders[run_key]
