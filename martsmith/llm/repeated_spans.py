"""Deduplicate passages across a corpus using sliding spans of consecutive sentences.

Spans are hashed and grouped by hash in a single shuffle. The first occurrence, ordered by document id and then
offset, is kept. Sentences covered by any later occurrence are removed. Spans are compared by 96-bit hash after
collapsing whitespace.

A passage that was pasted mid-sentence or has no sentence punctuation may not contain a complete span. Only in that
case, an anchor window of words is used as a fallback, so long passages are found regardless of punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.batches import HASH_MULTIPLIER, blocks, sentence_bounds
from martsmith.llm.corpus import document_key, sanitize_text, unique_column_name
from martsmith.llm.spans import join_findings, with_spans_replaced

# Duplicates within a block are detected map-side, so each block sends a span to its reducer at most once.
BLOCK_BYTES = 2**23

OCCURRENCE_SCHEMA = (
    "high bigint, low int, earlier int, id bigint, content bigint, start int, end int"
)


@dataclass(frozen=True)
class SpanSize:
    """A span is ``sentences`` consecutive sentences, extended until it has at least ``min_words`` words.

    The minimum prevents short stock phrases from counting as duplicates. Fewer sentences also form a span once they
    reach ``enough_words``. Any longer passage shared with another document is detected regardless of alignment: if it
    contains no span, an anchor window of ``min_words`` words is used. Identical overlapping anchors are merged.
    """

    sentences: int = 3
    min_words: int = 30
    enough_words: int = 50

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def find_duplicate_spans(
    docs: DataFrame, size: SpanSize = SpanSize(), column: str = "repeats"
) -> DataFrame:
    """Add ``column`` with the sorted ``start`` and ``end`` code point offsets of spans that duplicate an earlier one.

    Occurrences are ordered by document id, then content hash (for different texts sharing an id), then offset.
    Rows with the same id and text are treated as one document: they get the same spans and are not flagged as
    duplicates of each other. Null texts and texts too short for a span get an empty array.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(
                pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                yield _extract_span_occurrences(batch[block], size)

    keyed_df = docs.select(
        document_key().alias("key"), sanitize_text().alias("text")
    ).select("key.*", "text")
    # Rows with `earlier` > 0 are known duplicates within their block. Partitioning by it spreads them across tasks.
    rank = F.rank().over(
        Window.partitionBy("high", "low", "earlier").orderBy("id", "content", "start")
    )
    duplicates_df = (
        keyed_df.mapInArrow(extract_occurrences, OCCURRENCE_SCHEMA)
        .withColumn("place", rank)
        .where("earlier > 0 OR place > 1")
    )
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("finding")
    joined_df = join_findings(
        docs,
        duplicates_df.groupBy(F.struct("id", "content").alias("key")).agg(spans),
        column,
    )
    return joined_df.withColumn(column, F.coalesce(column, F.array()))


def remove_duplicate_spans(
    docs: DataFrame, size: SpanSize = SpanSize(), column: str = "repeats"
) -> DataFrame:
    """Run `find_duplicate_spans`, remove those spans from ``text`` and update ``n_chars`` if present."""
    return with_spans_replaced(find_duplicate_spans(docs, size, column), column)


def deduplicate_passages(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Run `remove_duplicate_spans`, drop documents it leaves blank and return only the input columns."""
    spans_col = unique_column_name(docs, "repeats")
    row_col = unique_column_name(docs, "row")
    # The explode prevents Catalyst from duplicating the span removal expression in the filter.
    deduped_df = (
        remove_duplicate_spans(docs, size, spans_col)
        .select(F.explode_outer(F.array(F.struct("*"))).alias(row_col))
        .select(f"{row_col}.*")
    )
    return deduped_df.where(
        (F.size(spans_col) == 0) | F.col("text").rlike(r"(?U)\S")
    ).drop(spans_col)


def _extract_span_occurrences(docs: pa.RecordBatch, size: SpanSize) -> pa.RecordBatch:
    """Return every span in the batch, with ``earlier`` counting the identical spans that precede it in the batch."""
    keys, row_indices = np.unique(
        np.column_stack([docs["id"], docs["content"]]), axis=0, return_index=True
    )
    words = _WordSequence.of(docs["text"].take(row_indices).to_pylist())
    sentence_spans = np.append(0, np.cumsum(words.sentence_words))[
        list(_build_sentence_spans(words.sentence_words, words.sentence_text, size))
    ]
    first, after = np.hstack(
        [sentence_spans, _select_anchor_windows(words, *sentence_spans, size)]
    )
    _, unique_indices = np.unique(first * len(words.offset) + after, return_index=True)
    byte_ranges = zip(
        words.offset[first[unique_indices]].tolist(),
        words.offset[after[unique_indices]].tolist(),
    )
    hashes = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(words.spelling[a:b]) for a, b in byte_ranges),
        "V16",
    )

    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    span_indices = unique_indices[order]
    first = first[span_indices]
    after = after[span_indices]
    # A run of one repeated word has an anchor window at every position. Merge them into a single occurrence.
    is_run_start = np.ones(len(span_indices), bool)
    is_run_start[1:] = (
        (hashes[1:] != hashes[:-1])
        | (first[1:] >= after[:-1])
        | (span_indices[1:] < sentence_spans.shape[1])
    )
    hashes = hashes[is_run_start]
    first = first[is_run_start]
    after = after[np.roll(is_run_start, -1)]

    columns = {"high": hashes.view(np.int64)[::2], "low": hashes.view(np.int32)[2::4]}
    columns["earlier"] = np.int32(
        np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    )
    columns["id"], columns["content"] = keys[words.text[first]].T
    columns["start"], columns["end"] = words.start[first], words.end[after - 1]
    return pa.record_batch(columns)


@dataclass(frozen=True)
class _WordSequence:
    """A batch of texts flattened into a single sequence of words.

    ``spelling`` stores each word followed by one space, starting at that word's byte ``offset``. ``text`` is the index
    of the word's source text, and ``start`` and ``end`` give its range in that text, including trailing whitespace.
    """

    spelling: bytes
    offset: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence_words: np.ndarray
    sentence_text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> _WordSequence:
        sentences, sentence_starts, sentence_counts = [], [], []
        for text in texts:
            bounds = sentence_bounds(text)
            sentences += [
                " ".join([*text[start:end].split(), ""]).encode()
                for start, end in pairwise(bounds)
            ]
            sentence_starts += bounds[:-1]
            sentence_counts.append(len(bounds) - 1)
        sentence_words = np.array(
            [sentence.count(b" ") for sentence in sentences], np.int64
        )
        sentence_text = np.repeat(np.arange(len(texts)), sentence_counts)
        word_bytes = b"".join(sentences)
        offset = np.append(
            0, np.flatnonzero(np.frombuffer(word_bytes, np.uint8) == ord(" ")) + 1
        )

        text_starts = np.cumsum([0, *map(len, texts)])
        is_space = np.strings.isspace(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<U1")
        )
        follows_break = np.roll(is_space, 1)
        follows_break[
            text_starts[sentence_text] + np.array(sentence_starts, np.int64)
        ] = True
        start, text = np.flatnonzero(follows_break & ~is_space), np.repeat(
            np.int32(sentence_text), sentence_words
        )
        end = np.minimum(np.append(start, len(is_space))[1:], text_starts[text + 1])
        start, end = np.int32(start - text_starts[text]), np.int32(
            end - text_starts[text]
        )
        return cls(word_bytes, offset, text, start, end, sentence_words, sentence_text)


def _select_anchor_windows(
    words: _WordSequence, first: np.ndarray, after: np.ndarray, size: SpanSize
) -> np.ndarray:
    """Return anchor word ranges for passages over ``enough_words`` long that strictly contain none of the given spans.

    Each passage selects the window with the minimum prefix hash. The choice depends only on the passage, so all its
    duplicates and most adjacent passages select the same window (Schleimer et al., "Winnowing", 2003).
    """
    passage_length = size.enough_words + 1
    window_length = min(size.min_words, size.enough_words)
    n_words = len(words.text)
    n_passages = max(0, n_words - passage_length + 1)
    min_span_end = np.full(n_words + 1, n_words)
    np.minimum.at(min_span_end, first, after)
    min_span_end = np.minimum.accumulate(min_span_end[::-1])[::-1]
    needs_anchor = (
        min_span_end[1 : n_passages + 1] >= np.arange(n_passages) + passage_length
    )
    needs_anchor &= words.text[:n_passages] == words.text[passage_length - 1 :]

    prefixes = np.ndarray(
        len(words.spelling), "<u8", words.spelling + bytes(8), strides=1
    )[words.offset[:-1]]
    prefixes <<= 8 * max(0, 8 - 2 * window_length)
    hash_keys = (prefixes * HASH_MULTIPLIER) >> 32 << 32 | np.arange(
        n_words, dtype=np.uint64
    )
    min_keys = reduce(
        np.minimum,
        (
            hash_keys[shift : shift + n_passages]
            for shift in range(passage_length - window_length + 1)
        ),
    )
    anchor_starts = np.unique(min_keys[needs_anchor].astype(np.uint32)).astype(np.int64)
    return np.stack([anchor_starts, anchor_starts + window_length])


def _build_sentence_spans(
    word_counts: np.ndarray, doc_indices: np.ndarray, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans as sorted sentence ranges, given each sentence's word count and document index.

    Spans are built both forwards and backwards from every sentence, so they fully cover a duplicate passage
    even if it ends in a few short sentences.
    """
    n_sentences = len(word_counts)
    first, after = _build_forward_spans(word_counts, doc_indices, size)
    reversed_first, reversed_after = _build_forward_spans(
        word_counts[::-1], doc_indices[::-1], size
    )
    first = np.append(first, n_sentences - reversed_after)
    after = np.append(after, n_sentences - reversed_first)
    return np.divmod(np.unique(first * (n_sentences + 1) + after), n_sentences + 1)


def _build_forward_spans(
    word_counts: np.ndarray, doc_indices: np.ndarray, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(word_counts)
    word_offsets = np.append(0, np.cumsum(word_counts))
    default_end = np.maximum(
        first + size.sentences,
        np.searchsorted(word_offsets, word_offsets[first] + size.min_words),
    )
    after = np.minimum(
        default_end,
        np.searchsorted(word_offsets, word_offsets[first] + size.enough_words),
    )
    is_within_doc = np.append(doc_indices, -1)[after - 1] == doc_indices[first]
    return first[is_within_doc], after[is_within_doc]
