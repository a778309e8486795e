"""Batch token sequences by length, using bucket boundaries that minimise padding.

The length histogram has at most ``max_length`` rows regardless of corpus size, and the boundaries are computed from
it by dynamic programming. Within a bucket, sequences are numbered in pseudo-random order using range partitioning
and split into batches, so no task holds a whole bucket and only a bucket's last batch can be partial.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.ordered import OrderedGroups
from martsmith.sizing import collect_bounded
from martsmith.sources.scratch import materialize


def plan_batches(
    docs: DataFrame,
    max_length: int = 2_048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of ``docs`` (``doc_id``, ``n_tokens``; other columns are ignored) to padded batches.

    Documents longer than ``max_length`` are split into consecutive segments. The result has one row per segment:
    ``doc_id``, ``segment``, ``token_start``, ``n_tokens``, ``bucket_length`` (the padded length), ``padding``,
    ``batch_id`` and ``slot`` (the position in the batch). Batches are numbered from 0 in order of bucket length
    and hold at most ``token_budget`` tokens, including padding.

    A document with a null or non-positive count gets one row with no tokens, bucket or batch. Null ids and
    duplicate rows are batched like any other. The result is deterministic for the same rows and ``seed``.
    """
    if not (0 < max_length <= token_budget and buckets > 0):
        raise ValueError(
            "there must be a bucket, and max_length must be from 1 to token_budget"
        )
    # The row id is only a tiebreaker, so that duplicate rows can also be spread across tasks.
    total_expr = "bigint(greatest(n_tokens, 0)) AS total"
    token_counts_df = docs.selectExpr(
        "doc_id", total_expr, "monotonically_increasing_id() AS row"
    )
    segments_df = materialize(token_counts_df, "token-counts").selectExpr(
        "*",
        f"posexplode(sequence(0, greatest(total - 1, 0), {max_length})) AS (segment, token_start)",
    )
    segments_df = segments_df.withColumn(
        "n_tokens", F.expr(f"int(least(total - token_start, {max_length}))")
    )
    non_empty_df = segments_df.where("n_tokens > 0")

    histogram = dict(
        collect_bounded(non_empty_df.groupBy("n_tokens").count(), max_length)
    )
    boundaries = find_bucket_boundaries(histogram, buckets) or [max_length]
    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    bucketed_df = non_empty_df.withColumns(
        {"bucket": bucket, "draw": F.xxhash64(F.lit(seed), "doc_id", "segment")}
    )
    ordered_groups = OrderedGroups.few(
        bucketed_df, ["bucket"], ["draw", "doc_id", "segment", "n_tokens", "row"]
    )

    numbered_df = ordered_groups.with_sums(running={"place": "1"}).rows.withColumns(
        {
            "bucket_length": F.lit(boundaries)[F.col("bucket")],
            "capacity": F.lit([token_budget // boundary for boundary in boundaries])[
                F.col("bucket")
            ],
            "first_batch": F.lit(
                _compute_batch_offsets(histogram, boundaries, token_budget)
            )[F.col("bucket")],
        }
    )
    segment_columns = ["doc_id", "segment", "token_start", "n_tokens"]
    plan_df = numbered_df.selectExpr(
        *segment_columns,
        "bucket_length",
        "bucket_length - n_tokens AS padding",
        "first_batch + (place - 1) DIV capacity AS batch_id",
        "int((place - 1) % capacity) AS slot",
    )
    return plan_df.unionByName(
        segments_df.where("total = 0").select(segment_columns), allowMissingColumns=True
    )


def build_padded_batches(
    plan_df: DataFrame, encoded_df: DataFrame, pad_id: int
) -> DataFrame:
    """Build one row per planned ``batch_id``, with its ``doc_ids``, ``lengths`` and padded ``token_ids``.

    ``encoded_df`` holds the ``token_ids`` counted for the plan. They are joined by ``doc_id``, so a null id or an id
    with conflicting sequences raises an error. Each batch is bounded by the token budget, so it fits in one row.
    """
    non_empty_df = plan_df.where("n_tokens > 0")
    max_length = non_empty_df.agg(F.max("n_tokens")).first()[0] or 1
    starts_expr = f"sequence(0, greatest(size(token_ids) - 1, 0), {max_length})"
    segments_df = encoded_df.selectExpr(
        "doc_id",
        f"posexplode(transform({starts_expr}, start -> slice(token_ids, start + 1, {max_length}))) AS (segment, ids)",
    )
    deduped_df = segments_df.groupBy("doc_id", "segment").agg(
        F.when(F.min("ids") == F.max("ids"), F.min("ids")).alias("ids")
    )
    ids = F.coalesce(
        "ids", F.raise_error("every planned doc_id must name one sequence of tokens")
    )
    padded_ids = F.concat(ids, F.array_repeat(F.lit(pad_id), F.col("padding"))).alias(
        "ids"
    )
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids))
    ).alias("slots")
    batches_df = (
        non_empty_df.join(deduped_df, ["doc_id", "segment"], "left")
        .groupBy("batch_id")
        .agg(slots)
    )
    return batches_df.selectExpr(
        "batch_id",
        "slots.doc_id AS doc_ids",
        "slots.n_tokens AS lengths",
        "slots.ids AS token_ids",
    )


def find_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket lengths that minimise total padding."""
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:].tolist())])
    cost, backpointers = lengths * cum_counts, []
    for _ in range(min(buckets, len(histogram)) - 1):
        cost, previous_end = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(previous_end)
    ends = [len(histogram)]
    for previous_end in reversed(backpointers):
        ends.append(previous_end[ends[-1]])
    return sorted({int(lengths[end]) for end in ends if end})


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per prefix of ``lengths``, the minimum padded size with one more bucket and the previous bucket's end.

    The optimal split point is non-decreasing in length, which allows divide-and-conquer optimisation.
    """
    min_cost = np.zeros_like(cost)
    previous_end = np.zeros_like(cost)
    stack = [(1, len(cost) - 1, 0, len(cost) - 2)]
    while stack:
        first, last, low, high = stack.pop()
        if first <= last:
            mid = (first + last) // 2
            candidates = slice(low, min(high, mid - 1) + 1)
            candidate_costs = cost[candidates] + lengths[mid] * (
                cum_counts[mid] - cum_counts[candidates]
            )
            min_cost[mid], previous_end[mid] = (
                candidate_costs.min(),
                low + candidate_costs.argmin(),
            )
            stack += [
                (first, mid - 1, low, previous_end[mid]),
                (mid + 1, last, previous_end[mid], high),
            ]
    return min_cost, previous_end


def _compute_batch_offsets(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[int]:
    """Return the first batch id of each bucket."""
    sequence_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        sequence_counts,
        np.searchsorted(boundaries, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_counts = -(-sequence_counts // (token_budget // np.array(boundaries)))
    return (np.cumsum(batch_counts) - batch_counts).tolist()
