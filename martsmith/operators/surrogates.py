"""Surrogate keys for dimensions too large for a 64-bit hash to be collision-free."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns
from martsmith.operators.skew import prefilter_lookup
from martsmith.sources.table import Table

ID_BUCKETS = 65_536


def with_surrogate_ids(
    df: DataFrame, dimension: Table, natural_key: Sequence[str]
) -> DataFrame:
    """Prepend an ``id`` column, reusing the existing id from ``dimension`` or assigning a new one.

    ``df`` must have one row per natural key. Rows are hashed into buckets, and bucket ``k`` assigns ids
    above the maximum stored id, at offsets equal to ``k`` modulo the bucket count. Ids from different buckets
    can't collide, and no task has to process all rows.
    """
    key_sql = ", ".join(natural_key)
    bucketed_df = with_columns(df, _lane=f"pmod(xxhash64({key_sql}), {ID_BUCKETS})")
    if dimension.exists:
        existing_df = dimension.read()
        (max_id,) = existing_df.selectExpr("coalesce(max(id), 0)").first()
        existing_ids = prefilter_lookup(
            existing_df.selectExpr(*natural_key, "id AS _known"), df, natural_key
        )
        bucketed_df = bucketed_df.join(existing_ids, list(natural_key), "left")
    else:
        max_id = 0
        bucketed_df = with_columns(bucketed_df, _known="cast(NULL AS bigint)")
    index_in_bucket = f"row_number() OVER (PARTITION BY _lane ORDER BY _known NULLS FIRST, {key_sql}) - 1L"
    return bucketed_df.selectExpr(
        f"coalesce(_known, {max_id + 1}L + ({index_in_bucket}) * {ID_BUCKETS} + _lane) AS id",
        *df.columns,
    )
