"""Merge changes into a stored table. Each function makes exactly one commit.

Merges are merge-on-read: changes are appended, and readers apply them to the existing rows. Once pending changes
reach a fifth of the table they are compacted: files containing a changed key are rewritten and range-partitioned by
key, so cold keys end up in files that stay untouched. A batch's amortized cost is therefore proportional to its size,
regardless of key distribution. A table small enough for one task is simply rewritten. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martsmith.operators.skew import lookup_join
from martsmith.sizing import fits_single_task
from martsmith.sources.folds import MergeSpec
from martsmith.sources.scratch import materialize
from martsmith.sources.table import Progress, Table

MAX_PENDING_RATIO = 0.2


def merge(
    table: Table,
    changes_df: DataFrame,
    merge_spec: MergeSpec,
    progress: Progress | None = None,
) -> None:
    """Merge ``changes_df`` (one row per key) into ``table``. A table must always use the same ``merge_spec``."""
    if not table.exists:
        table.append(changes_df.where(merge_spec.keep), progress)
    elif fits_single_task(table.read()):
        table.replace(merge_spec(table.read().unionByName(changes_df)), progress)
    elif table.pending_share < MAX_PENDING_RATIO:
        table.defer(changes_df, merge_spec, progress)
    else:
        keys, changes_df = list(merge_spec.keys), materialize(
            changes_df, "changes"
        ).unionByName(table.read(table.pending))
        range_predicate = _key_range_predicate(changes_df, keys[0])
        affected_files = table.files_holding(
            lambda target_df: target_df.where(range_predicate).join(
                changes_df, keys, "left_semi"
            )
        )
        if affected_files:
            changes_df = changes_df.unionByName(table.read(affected_files))
        table.replace_files(
            [*affected_files, *table.pending],
            merge_spec(changes_df.repartitionByRange(*keys)),
            progress,
        )


def upsert(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    progress: Progress | None = None,
) -> None:
    """Upsert ``changes_df`` (one row per key), keeping the highest ``order_by``. Replays and stale rows are no-ops."""
    merge(
        table,
        changes_df,
        MergeSpec.latest(changes_df.columns, keys, order_by),
        progress,
    )


def upsert_earliest(
    table: Table, df: DataFrame, keys: Sequence[str], position_col: str
) -> None:
    """Upsert the row with the lowest ``position_col`` for each key.

    An existing row is replaced only by one with an earlier position, so first-write-wins semantics hold even if
    batches arrive out of order.
    """
    merge_spec = MergeSpec.first(df.columns, keys, [position_col])
    merge(table, merge_spec(df), merge_spec)


def insert_absent(
    table: Table, df: DataFrame, keys: Sequence[str], progress: Progress | None = None
) -> None:
    """Append the rows whose key is not already in the table. Existing rows are never modified."""
    table.append(filter_new_keys(table, df, keys), progress)


def filter_new_keys(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not already in the table."""
    if not table.exists:
        return df
    return lookup_join(df, table.read().select(*keys), keys, "left_anti").select(
        *df.columns
    )


def merge_additive(
    table: Table,
    increments_df: DataFrame,
    keys: Sequence[str],
    progress: Progress | None = None,
) -> None:
    """Add each non-key column to its stored total. Keys whose totals are all zero are dropped.

    Not idempotent: to avoid double counting, callers must record the batch in ``progress`` and check it first.
    """
    sum_exprs = {
        name: f"cast(sum({name}) AS {dtype})"
        for name, dtype in increments_df.dtypes
        if name not in keys
    }
    merge_spec = MergeSpec(
        keys, sum_exprs, keep=" OR ".join(f"{name} != 0" for name in sum_exprs)
    )
    merge(table, merge_spec(increments_df), merge_spec, progress)


def replace_where(
    table: Table, condition: str, df: DataFrame, progress: Progress | None = None
) -> str:
    """Replace the existing rows that match ``condition`` with ``df``. Returns the path written."""
    affected_files = table.files_holding(lambda target_df: target_df.where(condition))
    if affected_files:
        df = df.unionByName(
            table.read(affected_files).where(f"({condition}) IS NOT TRUE")
        )
    return table.replace_files(affected_files, df, progress)


def replace_groups(
    table: Table, keys_df: DataFrame, df: DataFrame, progress: Progress | None = None
) -> None:
    """Replace all existing rows whose key is in ``keys_df`` with ``df``. Keys in ``keys_df`` must be unique."""
    affected_files = table.files_holding(
        lambda target_df: lookup_join(target_df, keys_df, keys_df.columns, "left_semi")
    )
    if affected_files:
        df = df.unionByName(
            lookup_join(
                table.read(affected_files), keys_df, keys_df.columns, "left_anti"
            )
        )
    table.replace_files(affected_files, df, progress)


def _key_range_predicate(changes_df: DataFrame, key: str) -> str:
    """Build a min/max predicate on an integer key, so Parquet can skip files outside the range of changed keys."""
    if dict(changes_df.dtypes)[key] != "bigint":
        return "true"
    min_key, max_key = changes_df.selectExpr(f"min({key})", f"max({key})").first()
    return (
        "false" if min_key is None else f"{key} >= {min_key}L AND {key} <= {max_key}L"
    )
