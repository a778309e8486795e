"""Incremental loads from the two source systems into staging, and analysis of document versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import timestamp_literal
from martsmith.operators.canonical_json import with_canonical_json
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.incremental import (
    LoadState,
    copy_in_batches,
    select_first_batches,
)
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import upsert
from martsmith.operators.skew import lookup_join
from martsmith.plans.settlement.documents import VERSION_COLUMNS
from martsmith.sources.scratch import materialize_if_needed
from martsmith.sources.warehouse import Warehouse

# Initial watermarks for loads with no saved state.
START_ID = -1
START_TIME = datetime(2022, 1, 1)

DOCUMENT_KEYS = ["collection_name", "object_id"]


class StagingResult(NamedTuple):
    """A staging table after a load, and its saved watermarks."""

    rows: DataFrame
    state: LoadState


def copy_table(
    source: DataFrame,
    name: str,
    warehouse: Warehouse,
    batch_rows: int | None = None,
    start: int = START_ID,
    key: str = "id",
) -> StagingResult:
    """Incrementally load a table with a unique, monotonically increasing ``key`` into ``stg_<name>``."""
    staging = warehouse.table(f"settlement/stg_{name}")
    state = LoadState(warehouse.table(f"settlement/load_state/{name}"))

    def upsert_batch(batch: DataFrame) -> None:
        upsert(staging, batch.drop("feed"), [key], [key])

    copy_in_batches(
        with_columns(source, feed=f"'{name}'"),
        state,
        upsert_batch,
        "feed",
        key,
        start,
        batch_rows,
    )
    return StagingResult(staging.read() if staging.exists else source.limit(0), state)


def copy_documents(
    source: DataFrame, warehouse: Warehouse, batch_rows: int | None = None
) -> DataFrame:
    """Upsert versions past each collection's ``update_ts`` watermark into staging, keeping the latest per object.

    Returns the staged documents, each with its collection's updated watermark.
    """
    staging = warehouse.table("settlement/stg_documents")
    state = LoadState(warehouse.table("settlement/load_state/documents_by_update_ts"))

    def upsert_batch(batch: DataFrame) -> None:
        upsert(
            staging,
            latest_per_key(batch, DOCUMENT_KEYS, VERSION_COLUMNS),
            DOCUMENT_KEYS,
            VERSION_COLUMNS,
        )

    copy_in_batches(
        source,
        state,
        upsert_batch,
        "collection_name",
        "update_ts",
        START_TIME,
        batch_rows,
    )
    watermark = (
        state.position_of(F.col("collection_name"))
        .cast("timestamp_ntz")
        .alias("last_loaded_ts")
    )
    staged_df = staging.read() if staging.exists else source.limit(0)
    return staged_df.select(
        *DOCUMENT_KEYS, "change_id", "update_ts", "object_value", watermark
    )


def preview_next_batches(
    documents: DataFrame, batch_limits: Sequence[int], watermark: datetime = START_TIME
) -> DataFrame:
    """Return the versions in the next batch and the resulting watermark, per collection and batch limit."""
    pending_df = documents.where(f"update_ts > {timestamp_literal(watermark)}").drop(
        "object_value"
    )
    return select_first_batches(
        pending_df, "collection_name", "update_ts", batch_limits
    ).selectExpr(
        "batch_limit",
        "collection_name",
        "change_id",
        "object_id",
        "update_ts",
        "batch_end AS next_saved_ts",
    )


def canonicalize_versions(documents: DataFrame) -> DataFrame:
    """Return each version's ``canonical`` JSON and the ``first_change_id`` at which its object had that content.

    Content is compared by hash, and only duplicate hashes are joined back to the versions.
    """
    canonical_df = with_canonical_json(
        documents.select("change_id", *DOCUMENT_KEYS, "object_value"),
        "object_value",
        "canonical",
    )
    versions = with_columns(canonical_df, digest="sha2(canonical, 256)")
    content_keys = [*DOCUMENT_KEYS, "digest"]
    content_stats = aggregate_by(
        versions, content_keys, earliest="min(change_id)", exports="count(*)"
    )
    duplicates = materialize_if_needed(
        content_stats.where("exports > 1").drop("exports"), "repeated-contents"
    )
    first_change_expr = (
        "if(canonical IS NULL, NULL, coalesce(earliest, change_id)) AS first_change_id"
    )
    return lookup_join(versions, duplicates, content_keys, "left").selectExpr(
        *canonical_df.columns, first_change_expr
    )
