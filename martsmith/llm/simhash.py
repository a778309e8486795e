"""Near-duplicate detection using 64-bit SimHash and an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` positions. The index groups
fingerprints into posting lists keyed by (position, byte). Pairs in the same list are filtered by their number of
matching bytes, then verified by exact Hamming distance.

Each posting list holds about 1/256 of the corpus, so large corpora use composite keys of several bytes, up to the
number a pair is guaranteed to share. This affects performance only, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.batches import map_text_batches
from martsmith.llm.corpus import document_key, quote_identifier, unique_column_name
from martsmith.operators.graph import connected_components
from martsmith.operators.skew import lookup_join
from martsmith.sources.scratch import materialize

SEED = 42
POSITIONS = 8

# Target mean posting list length. Bytes are added to the index key until lists are this short.
MEAN_LIST_LENGTH = 64

SHINGLE_BATCH_SIZE = 2**15


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 2_048,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` (bigint) and cluster's ``component_id``.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance`` (0 to 7). A cluster's
    id is its minimum document id, and is null only if all its ids are null. Texts with no words have fingerprint
    zero and are clustered normally. Duplicate input rows are preserved. Identical fingerprints are indexed once, and
    oversized posting lists are split into blocks of about ``block_size`` to spread large clusters across tasks.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, block_size
    )
    clustered = lookup_join(fingerprints, clusters, ["fingerprint"], "left")
    return clustered.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 2_048,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, preserving all columns.

    Ties are broken by the hash of the text, then the hash of the other columns. Identical rows are deduplicated.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, block_size
    )
    members = lookup_join(fingerprints, clusters, ["fingerprint"])
    # Flatten the key into top-level columns so the window and the join share one shuffle of the texts.
    key_cols = {
        unique_column_name(docs, field): document_key()[field]
        for field in ("id", "content")
    }
    duplicate_keys = (
        members.where("key != first_key").select("key.*").toDF(*key_cols).distinct()
    )

    rank_col = unique_column_name(docs, "place")
    metadata_json = F.to_json(
        F.struct(*(quote_identifier(name) for name in docs.columns if name != "text"))
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.xxhash64(metadata_json))
    )
    deduplicated = (
        docs.withColumns(key_cols)
        .withColumn(rank_col, duplicate_rank)
        .where(F.col(rank_col) == 1)
    )
    return deduplicated.join(duplicate_keys, list(key_cols), "left_anti").drop(
        *key_cols, rank_col
    )


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for digests in batched(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)),
        SHINGLE_BATCH_SIZE,
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 2_048
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all near-duplicate pairs.

    Each task reduces its verified pairs to a spanning forest, so there are never more edges than index entries.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"max_distance must be from 0 to {POSITIONS - 1}, so that near fingerprints share a byte"
        )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values in _align_batches_to_cells(batches):
            yield _build_spanning_forest(cells, values, max_distance)

    cells = _assign_cells(_build_postings(fingerprints, max_distance), block_size)
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_forests, "a bigint, b bigint")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a lookup from fingerprint to its cluster's minimum id and key.

    The lookup omits single-row clusters.
    """
    hashed = map_text_batches(
        lambda texts: {"bits": [fingerprint(text, shingle_words) for text in texts]},
        "bits bigint",
    )
    fingerprints = docs.select(
        "doc_id", document_key().alias("key"), hashed["bits"].alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    edges = materialize(
        build_fingerprint_edges(distinct, max_distance, block_size), "near-fingerprints"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "groups",
    )
    canonical = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("first_key")
    )
    return fingerprints, lookup_join(
        members.select("fingerprint", "component"), canonical, ["component"]
    )


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to posting lists keyed by combinations of ``key_size`` (position, byte) pairs.

    Near-duplicates match in at least ``key_size`` of the first ``max_distance + key_size`` positions, so later
    positions don't need to be indexed.
    """
    count, key_size = fingerprints.count(), 1
    while (
        key_size < POSITIONS - max_distance and count > MEAN_LIST_LENGTH * 256**key_size
    ):
        key_size += 1

    def build_list_key(positions: tuple[int, ...]) -> Column:
        mask = int.from_bytes(
            bytes(255 * (position in positions) for position in range(POSITIONS)),
            signed=True,
        )
        return F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))

    list_keys = F.array(
        *map(build_list_key, combinations(range(max_distance + key_size), key_size))
    )
    return fingerprints.select(F.explode(list_keys).alias("list"), "fingerprint")


def _assign_cells(postings: DataFrame, block_size: int) -> DataFrame:
    """Assign one ``cell`` per short posting list. Split long lists into blocks, with one cell per pair of blocks."""
    lengths = postings.groupBy("list").count().where(F.col("count") > 2 * block_size)
    long_lists = materialize(
        lengths.selectExpr("list", f"int(ceil(count / {block_size})) AS blocks"),
        "long-lists",
    )
    if long_lists.isEmpty():
        return postings.withColumnRenamed("list", "cell")
    with_block_counts = lookup_join(postings, long_lists, ["list"], "left").fillna(
        {"blocks": 2}
    )
    block_pairs = with_block_counts.selectExpr(
        "*",
        "int(pmod(xxhash64(fingerprint), blocks)) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    cell_expr = "xxhash64(list, least(own, other), greatest(own, other)) AS cell"
    return block_pairs.where("own != other").selectExpr(cell_expr, "fingerprint")


def _align_batches_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell so that no cell spans two batches. Yields arrays of cells and fingerprints."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [remainder, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_cells, remainder = np.hsplit(
            entries, [np.searchsorted(entries[0], entries[0, -1])]
        )
        yield complete_cells
    yield remainder


def _build_spanning_forest(
    cells: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Find near-duplicate pairs within each cell and link each fingerprint to the minimum of its component."""
    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    cell_end = np.searchsorted(cells, cells, side="right")
    left, offset = np.arange(len(cells)), 1
    while len(left := left[left + offset < cell_end[left]]):
        diff_bits = (values[left] ^ values[left + offset]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= POSITIONS - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": distinct[non_roots], "b": distinct[roots[non_roots]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) node pair and return every node's root, the minimum node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
