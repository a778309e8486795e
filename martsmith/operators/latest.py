"""Deduplicate to the first or latest row per key.

These operators use aggregates rather than window functions to handle skew: with map-side partial aggregation,
even a hot key sends only one row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Nulls sort lowest, and null keys form a group."""
    return _select_row_per_key("max_by", df, keys, order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key. Nulls sort lowest, and null keys form a group."""
    return _select_row_per_key("min_by", df, keys, order_by)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    deduped_df = aggregate_by(
        df,
        keys,
        _picked=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))",
    )
    return deduped_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_picked.`{name}`" for name in df.columns)
    )
