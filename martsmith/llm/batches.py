"""Helpers for running Python UDFs on size-bounded blocks of texts, and for word and sentence tokenization."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martsmith.llm.corpus import sanitize_text

# Intermediate arrays are tens of times larger than the input text. This block size keeps them in the CPU cache.
BLOCK_BYTES = 2**19

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A sentence ends at a newline, a CJK terminator, or terminal punctuation and any closing quotes followed by whitespace.
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[\n。！？]\s*""")

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is less than ``limit``."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def map_text_batches(
    function: Callable[[list[str]], Columns],
    fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of the ``text`` column and return its output as a struct of ``fields`` (DDL)."""
    schema = StructType.fromDDL(fields)
    struct = to_arrow_type(schema)

    def process_block(texts: pa.Array) -> pa.Array:
        columns = function(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(columns[field.name], field.type) for field in struct], type=struct
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        result = pa.concat_arrays(
            [process_block(texts[block]) for block in blocks(sizes, block_bytes)]
        )
        # Python workers are reused across tasks and would otherwise retain peak memory that later stages need.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(process_batch, schema)(sanitize_text())


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def sentence_bounds(text: str) -> list[int]:
    """Return the sentence boundary offsets, from 0 to ``len(text)``. Sentences include their trailing whitespace."""
    bounds = [0, *(match.end() for match in SENTENCE_END.finditer(text))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts, as offsets into one character array. ``text`` holds each word's text index."""

    characters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], is_word_char: Callable[[np.ndarray], np.ndarray]
    ) -> TokenizedTexts:
        characters = np.frombuffer(f"{' '.join(texts)} ".encode("utf-32-le"), "<U1")
        boundaries = np.flatnonzero(np.diff(is_word_char(characters), prepend=False))
        start, end = boundaries[0::2], boundaries[1::2]
        word_offsets = np.searchsorted(
            start, np.cumsum([len(text) + 1 for text in texts])
        )
        return cls(
            characters,
            start,
            end,
            np.repeat(np.arange(len(texts)), np.diff(word_offsets, prepend=0)),
        )

    def beginnings(
        self, max_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each prefix length up to ``max_length``, the indices of words that reach it, and their prefix hashes.

        The end of a word counts as an extra character, to distinguish a whole word from a prefix of a longer one.
        """
        codes = self.characters.view("<u4") + np.uint32(1)
        codes[self.end] = 0
        lengths = self.end - self.start
        indices = np.arange(len(self.start))
        hashes = np.full(len(indices), HASH_MULTIPLIER)
        for length in range(1, max_length + 1):
            hashes = (
                hashes
                ^ (hashes >> np.uint64(32))
                ^ codes[self.start[indices] + (length - 1)]
            ) * HASH_MULTIPLIER
            yield length, indices, hashes
            remaining = np.flatnonzero(lengths[indices] >= length)
            indices = indices[remaining]
            hashes = hashes[remaining]
