"""Exact top-k inner-product search using the three-phase uniform threshold method (Cao and Wang, PODC 2004).

Vector dimensions are split into slices. Each slice produces a list of partial inner products, and a candidate's
score is the sum of its partial scores across all slices.

1. Each candidate shard fully scores the top candidates of each slice. A query's k-th best score is a safe cutoff.
2. The cutoff is sent to every shard. To reach it, a candidate must score at least ``cutoff / slices`` in some slice,
   so only partial scores meeting that uniform threshold are needed. Candidates whose upper bound is below the
   cutoff are pruned.
3. The remaining candidates are scored exactly and ranked.

Queries and candidates are cogrouped in a grid of bounded blocks, so neither side has to fit in memory or be
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.sources.scratch import materialize

# Limit on the magnitude of scores and their bounds, leaving headroom to add them without int64 overflow.
SCORE_LIMIT = 2**61

# Matrix multiplication is fastest on doubles, which represent every integer below this exactly.
MAX_EXACT_DOUBLE_INT = 2**53

SCORE_BATCH_SIZE = 2**20

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Returns null for a null vector or a null or non-finite component."""
    is_finite = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)
    )
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    block_components: int = 2**21,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``; other columns are ignored. Self-matches by id are
    excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Duplicate ids keep
    their minimum vector. Shorter vectors are zero-padded. If a score could reach `SCORE_LIMIT`, an error is raised
    to prevent silent overflow. Each task holds about ``block_components`` vector components from each side.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    queries = materialize(_deduplicate_vectors(queries), "queries")
    # Identical vectors tie, so only the first k + 1 can be returned (the extra one covers an excluded self-match).
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        _deduplicate_vectors(candidates)
        .withColumn("place", duplicate_rank)
        .where(F.col("place") <= k + 1)
    )
    grid = _Grid.of(
        queries,
        materialize(eligible.drop("place"), "candidates"),
        slices,
        block_components,
    )

    initial_hits = _rank_hits(
        grid.scan(queries, partial(_score_top_candidates, k=k)), k
    )
    cutoffs = initial_hits.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", F.nvl("cutoff", F.lit(-SCORE_LIMIT))
    )
    return _rank_hits(
        grid.scan(
            materialize(with_cutoffs, "cutoffs"), partial(_score_above_cutoff, k=k)
        ),
        k,
    )


@dataclass(frozen=True)
class _Grid:
    """A partitioning grid with one cell per (query block, candidate shard) pair."""

    candidates: DataFrame
    blocks: int
    shards: int
    slices: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        slices: int,
        block_components: int,
    ) -> _Grid:
        def count_blocks(df: DataFrame) -> int:
            return math.ceil(
                df.selectExpr("coalesce(sum(size(vector) + 1), 1)").first()[0]
                / block_components
            )

        num_blocks = count_blocks(queries)
        num_cores = candidates.sparkSession.sparkContext.defaultParallelism
        return cls(
            candidates,
            num_blocks,
            max(count_blocks(candidates), math.ceil(num_cores / num_blocks)),
            slices,
        )

    def scan(
        self,
        queries: DataFrame,
        select_hits: Callable[[np.ndarray, np.ndarray, pa.Table], Hits],
    ) -> DataFrame:
        """Apply ``select_hits`` to the partial scores of every cell and return the combined hits."""
        slices = self.slices

        def score_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            hits = [np.empty((3, 0), np.int64)]
            candidate_ids = shard["vec_id"].to_numpy()
            for batch, partial_scores in _compute_partial_scores(block, shard, slices):
                query_ids = batch["vec_id"].to_numpy()
                query, candidate, score = select_hits(
                    partial_scores, query_ids[:, None] != candidate_ids, batch
                )
                hits.append(
                    np.stack([query_ids[query], candidate_ids[candidate], score])
                )
            return pa.table(
                list(np.hstack(hits)), names=["query_id", "vec_id", "score"]
            )

        def group_by_cell(
            df: DataFrame, hash_col: str, buckets: int, replica_col: str, replicas: int
        ):
            replicated = df.selectExpr(
                "*",
                f"int(pmod(xxhash64(vec_id), {buckets})) AS {hash_col}",
                f"explode(sequence(0, {replicas - 1})) AS {replica_col}",
            )
            # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
            num_partitions = min(
                4 * buckets * replicas,
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
            return replicated.repartition(num_partitions, "block", "shard").groupBy(
                "block", "shard"
            )

        blocks = group_by_cell(queries, "block", self.blocks, "shard", self.shards)
        shards = group_by_cell(
            self.candidates, "shard", self.shards, "block", self.blocks
        )
        return blocks.cogroup(shards).applyInArrow(
            score_cell, "query_id bigint, vec_id bigint, score bigint"
        )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    valid = df.select("vec_id", "vector").where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    min_vector = F.min("vector").cast("array<bigint>").alias("vector")
    return valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(min_vector)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _compute_partial_scores(
    block: pa.Table, shard: pa.Table, slices: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of queries with their partial scores, indexed by (slice, query, candidate)."""
    if not (len(block) and len(shard)):
        return
    vectors = pa.chunked_array([*block["vector"].chunks, *shard["vector"].chunks])
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(vectors), lengths.max()), np.int64)
    padded[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()

    norms = np.linalg.norm(padded.astype(np.float64), axis=1)
    score_bound = norms[: len(block)].max() * norms[len(block) :].max()
    if score_bound >= SCORE_LIMIT:
        raise OverflowError("the vectors' components are too large for 64-bit scores")
    parts = np.array_split(
        padded.astype(np.float64) if 2 * score_bound < MAX_EXACT_DOUBLE_INT else padded,
        slices,
        axis=1,
    )
    batch_size = max(1, SCORE_BATCH_SIZE // (slices * len(shard)))
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        partial_scores = [
            part[start : start + len(batch)] @ part[len(block) :].T for part in parts
        ]
        yield batch, np.array(partial_scores, np.int64)


def _score_top_candidates(
    partial_scores: np.ndarray, eligible: np.ndarray, _queries: pa.Table, k: int
) -> Hits:
    """Phase 1: compute exact scores for the top candidates of each slice."""
    depth = min(k + 1, partial_scores.shape[2])
    is_top = np.zeros_like(eligible)
    for scores in partial_scores:
        np.put_along_axis(
            is_top, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    query, candidate = np.nonzero(is_top & eligible)
    return _select_top_k(
        query, candidate, partial_scores[:, query, candidate].sum(0), k
    )


def _score_above_cutoff(
    partial_scores: np.ndarray, eligible: np.ndarray, queries: pa.Table, k: int
) -> Hits:
    """Phases 2 and 3: prune candidates by the uniform threshold and their upper bound, then score the rest exactly."""
    cutoff = queries["cutoff"].to_numpy()
    threshold = -(-cutoff // len(partial_scores))
    meets_threshold = partial_scores >= threshold[:, None]
    query, candidate = np.nonzero(meets_threshold.any(0) & eligible)
    upper_bound = np.where(
        meets_threshold[:, query, candidate],
        partial_scores[:, query, candidate],
        threshold[query] - 1,
    ).sum(0)
    can_reach_cutoff = upper_bound >= cutoff[query]
    query = query[can_reach_cutoff]
    candidate = candidate[can_reach_cutoff]

    score = partial_scores[:, query, candidate].sum(0)
    meets_cutoff = score >= cutoff[query]
    return _select_top_k(
        query[meets_cutoff], candidate[meets_cutoff], score[meets_cutoff], k
    )


def _select_top_k(
    query: np.ndarray, candidate: np.ndarray, score: np.ndarray, k: int
) -> Hits:
    """Return the top ``k`` hits per query. Query indices must be sorted, and candidate indices must follow id order."""
    order = np.lexsort((candidate, -score, query))
    top_indices = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return query[top_indices], candidate[top_indices], score[top_indices]
