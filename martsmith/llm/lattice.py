"""SentencePiece word segmentation over a lattice built from a suffix array.

The words in a batch are concatenated and their suffixes sorted. Two binary searches per piece find the range of
its occurrences, each of which is a lattice edge. Edges are sorted by position within the word and relaxed for all
words at once, recording at each position the last piece of the correct segmentation of that prefix.

For a unigram model, that is the highest-scoring (Viterbi) path. BPE scores are merge ranks and aren't additive.
The BPE result is the unique path on which no merge would join two adjacent pieces, so an edge is selected if it
can follow the previous piece. Both methods produce the same ids as SentencePiece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np

from martsmith.llm.batches import HASH_MULTIPLIER

# No piece contains this character, so no edge crosses it.
SEPARATOR = "\0"
MAX_UNICODE_CHAR = "\U0010ffff"

# Sentinel id for a single out-of-vocabulary character.
NO_PIECE = -1

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# Number of index bits in the hash table that caches whether one piece can follow another.
MEMO_BITS = 21

# The (starts, ends, piece ids) of lattice edges, grouped and ordered by end position within the word.
Edges = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and scores indexed by id, with SentencePiece's whitespace marker replaced by a plain space.

    Control and byte tokens have an empty piece. If the model uses byte fallback, ``byte_ids`` maps each byte value
    to its id; otherwise consecutive unknown characters collapse into a single ``unknown_id``.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    is_bpe: bool
    unknown_id: int
    byte_ids: Sequence[int] = ()


class Segmenter:
    """Encodes batches of words with a fixed vocabulary, caching BPE merge checks across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = np.array([*map(len, vocabulary.pieces), 1])
        self._longest = int(self._lengths.max())
        pieces = np.array(vocabulary.pieces, f"<U{self._longest}")
        self._ids = np.argsort(pieces)[np.count_nonzero(self._lengths == 0) :]
        self._lowest = pieces[self._ids]
        self._highest = np.strings.ljust(self._lowest, self._longest, MAX_UNICODE_CHAR)
        self._merges = _BpeMergeChecker(vocabulary)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` and return parallel arrays of word indices and token ids, in token order."""
        codes = np.frombuffer(SEPARATOR.join([*words, ""]).encode("utf-32-le"), "<u4")
        widths = np.array([len(word) + 1 for word in words], np.int64)
        word_starts = np.cumsum(widths) - widths
        word_idx = np.repeat(np.arange(len(words)), widths)
        position = np.arange(len(codes)) - word_starts[word_idx]
        relax = (
            self._relax_by_merges if self._vocabulary.is_bpe else self._relax_by_scores
        )
        last_piece = relax(self._edges(codes, position), len(codes))

        is_piece_end = np.zeros(len(codes), bool)
        cursors = word_starts + widths - 1
        while len(cursors := cursors[position[cursors] > 0]):
            is_piece_end[cursors] = True
            cursors = cursors - self._lengths[last_piece[cursors]]
        ends = np.flatnonzero(is_piece_end)
        return self._spell_unknowns(word_idx[ends], last_piece[ends], codes[ends - 1])

    def _edges(self, codes: np.ndarray, position: np.ndarray) -> Edges:
        """Build an edge for each piece occurrence, plus a `NO_PIECE` edge for each character that isn't a piece."""
        order = suffix_array(codes, self._longest)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(codes, (0, self._longest)), self._longest
        )
        suffixes = windows[order].view(self._lowest.dtype).ravel()
        first = np.searchsorted(suffixes, self._lowest, side="left")
        counts = np.searchsorted(suffixes, self._highest, side="right") - first
        piece = np.repeat(self._ids, counts)
        occurrence = np.arange(len(piece)) + np.repeat(
            first + counts - np.cumsum(counts), counts
        )
        end = order[occurrence] + self._lengths[piece]

        is_unknown = position > 0
        is_unknown[end[self._lengths[piece] == 1]] = False
        end, piece = np.append(end, np.flatnonzero(is_unknown)), np.append(
            piece, np.full(is_unknown.sum(), NO_PIECE)
        )
        # Use the narrowest dtype to minimize the number of radix sort passes.
        end_position = position.astype(np.min_scalar_type(position.max(initial=0)))[end]
        edge_order = np.argsort(end_position, kind="stable")
        end, piece = end[edge_order], piece[edge_order]
        start = end - self._lengths[piece]
        return (
            (start[a:b], end[a:b], piece[a:b])
            for a, b in pairwise(np.cumsum(np.bincount(end_position)).tolist())
        )

    def _relax_by_merges(self, edges: Edges, length: int) -> np.ndarray:
        last_piece = np.full(length, NO_PIECE, np.int32)
        for start, end, piece in edges:
            is_valid = self._merges.can_follow(last_piece[start], piece)
            last_piece[end[is_valid]] = piece[is_valid]
        return last_piece

    def _relax_by_scores(self, edges: Edges, length: int) -> np.ndarray:
        scores = np.array(self._vocabulary.scores)
        scores = np.append(scores, scores[self._ids].min() - UNKNOWN_PENALTY)
        last_piece = np.full(length, NO_PIECE, np.int32)
        best_score = np.zeros(length)
        for start, end, piece in edges:
            score = best_score[start] + scores[piece]
            ranked = np.lexsort((start, -score, end))
            best_edges = ranked[np.diff(end[ranked], prepend=-1) != 0]
            best_score[end[best_edges]], last_piece[end[best_edges]] = (
                score[best_edges],
                piece[best_edges],
            )
        return last_piece

    def _spell_unknowns(
        self, word_idx: np.ndarray, ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each `NO_PIECE` to byte ids for its character in ``codes``, or collapse each run to one unknown id."""
        is_unknown = ids == NO_PIECE
        if not self._vocabulary.byte_ids:
            keep_mask = (
                ~is_unknown
                | np.diff(is_unknown, prepend=False)
                | (np.diff(word_idx, prepend=-1) != 0)
            )
            return (
                word_idx[keep_mask],
                np.where(is_unknown, self._vocabulary.unknown_id, ids)[keep_mask],
            )
        encoded = [chr(code).encode() for code in codes[is_unknown].tolist()]
        repeats = np.ones(len(ids), np.int64)
        repeats[is_unknown] = list(map(len, encoded))
        ids = np.repeat(ids, repeats)
        ids[ids == NO_PIECE] = np.take(
            self._vocabulary.byte_ids, np.frombuffer(b"".join(encoded), np.uint8)
        )
        return np.repeat(word_idx, repeats), ids


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting suffixes by at least their first ``depth`` characters."""
    order = np.argsort(codes)
    keys = codes
    prefix_len = 1
    while prefix_len < depth:
        rank = np.zeros(len(codes) + prefix_len, np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        keys = rank[:-prefix_len] * (len(codes) + 1) + rank[prefix_len:]
        order = np.argsort(keys)
        prefix_len = 2 * prefix_len
    return order


class _BpeMergeChecker:
    """Checks whether BPE encodes the concatenation of two pieces as exactly those two pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.pieces
        self._score_of = {
            piece: score
            for piece, score in zip(vocabulary.pieces, vocabulary.scores)
            if piece
        }
        self._growth = cache(partial(_growth, score_of=self._score_of))
        self._memo = np.zeros(2**MEMO_BITS, np.int64)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check if each ``right`` id can follow its ``left`` id. Each cache slot stores its latest pair and result."""
        pair = (right + 2) << 31 | (left + 1)
        slot = (pair.view(np.uint64) * HASH_MULTIPLIER >> (64 - MEMO_BITS)).view(
            np.int64
        )
        entry = self._memo[slot]
        if len(misses := np.flatnonzero(entry >> 1 != pair)):
            _, first, inverse = np.unique(
                pair[misses], return_index=True, return_inverse=True
            )
            results = np.array(
                list(
                    map(
                        self._replay,
                        left[misses[first]].tolist(),
                        right[misses[first]].tolist(),
                    )
                )
            )
            entry[misses] = self._memo[slot[misses]] = (
                pair[misses] << 1 | results[inverse]
            )
        return entry & 1 == 1

    def _replay(self, left_id: int, right_id: int) -> bool:
        """Check one pair by replaying both pieces' merges in BPE order: highest score first, leftmost on ties."""
        if right_id == NO_PIECE:
            return False
        right_steps = self._growth(self._pieces[right_id])
        if right_steps[-1][1] != self._pieces[right_id]:
            return False
        if left_id == NO_PIECE:
            return True
        left_steps = self._growth(self._pieces[left_id])
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self._score_of.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_idx += 1
            elif left_score > -math.inf:
                left_idx += 1
            else:
                return True


def _growth(piece: str, score_of: Mapping[str, float]) -> list[tuple[float, str, str]]:
    """Return a piece's BPE merge steps, each as (next merge's score, current first symbol, current last symbol)."""
    symbols, steps = list(piece), []
    while True:
        scores = [
            score_of.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(scores, default=-math.inf)
        steps.append((best_score, symbols[0], symbols[-1]))
        if best_score == -math.inf:
            return steps
        merge_idx = scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
