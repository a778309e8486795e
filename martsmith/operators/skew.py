"""Skew-aware joins and group aggregates that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only in some plan shapes, and measures input bytes, so it misses
keys whose *output* is large. These joins count first and salt only the keys that need it. The salt is a hash
of the row and its input partition id: it distributes even exact duplicates, and unlike a random number it sends
every row to the same partition when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.sizing import (
    is_auto_broadcastable,
    fits_single_task,
    target_rows_per_task,
)
from martsmith.sources.scratch import materialize_if_needed

# Maximum number of keys to split, which bounds the size of the hot key broadcast. Any other key is left
# unsplit and accounts for less than a ten-thousandth of the work.
MAX_HOT_KEYS = 10_000

# A key gets at most this many salt buckets per shuffle partition.
SALTS_PER_PARTITION = 4

SALT_COLUMNS = ("_left_part", "_right_part")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with their row count as ``_weight``, or None if there are none."""
    if fits_single_task(df):
        return None
    return _collect_hot_keys(aggregate_by(df, keys, _weight="count(*)"))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``counted_in`` is a cheaper DataFrame
    with the same keys as ``df``, used for hot key detection.
    """
    key_source_df = df if counted_in is None else counted_in
    hot_keys = (
        None
        if fits_single_task(key_source_df) or is_auto_broadcastable(lookup_df)
        else find_hot_keys(key_source_df, on)
    )
    if hot_keys is None:
        return df.join(
            (
                lookup_df
                if how == "inner"
                else prefilter_lookup(lookup_df, key_source_df, on)
            ),
            list(on),
            how,
        )
    salt_counts = hot_keys.selectExpr(
        *on, f"{_salt_count(df)} AS _left_parts", "1 AS _right_parts"
    )
    left, right = _add_salts(df, lookup_df, on, salt_counts)
    return left.join(right, [*on, *SALT_COLUMNS], how).drop(*SALT_COLUMNS)


def prefilter_lookup(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup_df`` to the join keys in ``df``, if those keys can be broadcast.

    Spark can't broadcast the left side of a left join, so even a small batch would shuffle the entire lookup
    table. A broadcast semi join on the batch's keys filters the table during its scan instead.
    """
    keys_df = df.select(*on)
    if fits_single_task(lookup_df) or not is_auto_broadcastable(keys_df):
        return lookup_df
    return lookup_df.join(keys_df, list(on), "left_semi")


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, balancing tasks by output size.

    A key with too many matches for one task is salted on both sides, with one pair of salt buckets per task.
    """
    spark, right = left.sparkSession, prefilter_lookup(right, left, on)
    key_counts = aggregate_by(left, on, _left_rows="count(*)").join(
        aggregate_by(right, on, _right_rows="count(*)"), list(on)
    )
    key_counts = materialize_if_needed(
        with_columns(key_counts, _weight="cast(_left_rows AS double) * _right_rows"),
        "matches-per-key",
    )
    (output_row_count,) = key_counts.selectExpr("coalesce(sum(_weight), 0)").first()
    if output_row_count <= target_rows_per_task(spark):
        return left.join(right, list(on))

    join_keys = list(on)
    if (hot_keys := _collect_hot_keys(key_counts)) is not None:
        total_buckets = _salt_count(left)
        # Equal row counts in the left and right buckets minimize row replication.
        left_buckets = f"cast(least({total_buckets}, ceil(sqrt({total_buckets} * (_left_rows / _right_rows)))) AS int)"
        right_buckets = f"cast(ceil({total_buckets} / {left_buckets}) AS int)"
        salt_counts = hot_keys.selectExpr(
            *on, f"{left_buckets} AS _left_parts", f"{right_buckets} AS _right_parts"
        )
        left, right = _add_salts(left, right, on, salt_counts)
        join_keys += SALT_COLUMNS
    # An explicit partition count stops Spark from coalescing partitions with small input but large output.
    left, right = (
        side.repartition(_get_shuffle_partitions(left), *join_keys)
        for side in (left, right)
    )
    return left.join(right, join_keys).drop(*SALT_COLUMNS)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add the named group aggregates to every row, treating null as a regular key.

    Non-skewed groups use a window. The rows of hot groups are not shuffled: their aggregates are
    computed separately and broadcast back.
    """
    window_exprs = {
        name: f"{expr} OVER (PARTITION BY {', '.join(keys)})"
        for name, expr in aggregates.items()
    }
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return with_columns(df, **window_exprs)
    non_skewed_df, skewed_df = (
        null_safe_broadcast_join(df, hot_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    skewed_df = null_safe_broadcast_join(
        skewed_df, aggregate_by(skewed_df, keys, **aggregates), keys, "inner"
    )
    return with_columns(non_skewed_df, **window_exprs).unionByName(skewed_df)


def null_safe_broadcast_join(
    df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast ``small_df`` and join with null-safe equality. The caller must bound its size."""
    key_aliases = {key: f"_same_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), join_condition, how
    ).drop(*key_aliases.values())


def _collect_hot_keys(key_weights: DataFrame) -> DataFrame | None:
    spark = key_weights.sparkSession
    hot_keys = (
        key_weights.where(f"_weight > {target_rows_per_task(spark)}")
        .orderBy(F.desc("_weight"))
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _salt_count(df: DataFrame) -> str:
    max_salts = SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    return f"cast(least({max_salts}, ceil({SALTS_PER_PARTITION} * _weight / {target_rows_per_task(df.sparkSession)})) AS int)"


def _add_salts(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket on its own side, and replicate it for every bucket of the other side."""

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [f"`{name}`" for name in df.columns]
        salt = f"hash(spark_partition_id(), {', '.join(columns)})"
        return null_safe_broadcast_join(df, salt_counts, on, "left").selectExpr(
            *columns,
            f"if(_{side}_parts > 1, pmod({salt}, _{side}_parts), 0) AS _{side}_part",
            f"explode(sequence(0, coalesce(_{other_side}_parts, 1) - 1)) AS _{other_side}_part",
        )

    return salt_and_replicate(left, "left", "right"), salt_and_replicate(
        right, "right", "left"
    )
