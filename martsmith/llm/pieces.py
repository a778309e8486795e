"""Encode texts as SentencePiece token ids and decode them, without a shuffle.

The sentencepiece package is only used to read the model file and normalise texts. Each block of texts is reduced to
its distinct words, which `martsmith.llm.lattice` segments into pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martsmith.llm.batches import Columns, blocks, build_list_array, map_text_batches
from martsmith.llm.corpus import with_struct_fields
from martsmith.llm.lattice import SEPARATOR, Segmenter, Vocabulary

SPACE_MARK = "\u2581"

# Larger blocks benefit more from word deduplication. A lattice uses about 250 bytes per character.
BLOCK_BYTES = 2**24
LATTICE_BYTES = 2**18

DECODE_BATCH_IDS = 2**18


class PieceModel:
    """A unigram or BPE model without user-defined symbols. Only the model file's bytes are sent to executors."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file from the driver's local filesystem."""
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return PieceModel, (self._serialized,)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        model = self._processor
        ids = range(len(self._processor))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            "" if any(check(i) for check in special_checks) else model.id_to_piece(i)
            for i in ids
        ]
        scores = [model.get_score(i) for i in ids]
        return Vocabulary(
            pieces=[piece.replace(SPACE_MARK, " ") for piece in pieces],
            scores=scores,
            # BPE scores are negated ranks, whereas unigram scores are log probabilities.
            is_bpe=all(score.is_integer() for score in scores),
            unknown_id=model.unk_id(),
            byte_ids=sorted(
                (i for i in ids if model.is_byte(i)), key=model.id_to_piece
            ),
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = pa.array(
            [
                self._processor.normalize(text).replace(SPACE_MARK, " ")
                for text in texts
            ],
            pa.string(),
        )
        words, first_word_indices = self._words(normalized)
        dict_encoded = words.dictionary_encode()
        sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()
        batches = (
            dict_encoded.dictionary[block].to_pylist()
            for block in blocks(sizes, LATTICE_BYTES)
        )
        encoded = [
            build_list_array(*self._segmenter.encode(batch), len(batch))
            for batch in batches
        ]
        ids_by_word = pa.concat_arrays(encoded).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(first_word_indices), ids_by_word.values
        )

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each sequence of token ids to text."""
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        return [
            text
            for block in blocks(lengths, DECODE_BATCH_IDS)
            for text in self._spelt(sequences[block])
        ]

    def _spelt(self, sequences: pa.ListArray) -> list[str | None]:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces
        ids = np.where(
            (ids >= 0) & (ids < len(surfaces)), ids, self.vocabulary.unknown_id
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(sequences).fill_null(0))
        ).astype(np.int32)
        token_bytes = surfaces.take(ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=sequences.is_null()),
            b"",
        )

        # The dummy prefix space added during encoding is part of the first non-empty piece.
        non_empty = np.append(np.flatnonzero(pc.binary_length(token_bytes)), len(ids))
        first_ids = np.append(ids, self.vocabulary.unknown_id)[
            non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ]
        adds_dummy_prefix = self._processor.normalize("a").startswith(SPACE_MARK)
        prefix_lengths = [
            int(adds_dummy_prefix and self.vocabulary.pieces[i].startswith(" "))
            for i in first_ids
        ]
        return [
            None if data is None else data[prefix_length:].decode(errors="replace")
            for data, prefix_length in zip(joined.to_pylist(), prefix_lengths)
        ]

    def _words(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts (zero-copy) where no piece can cross. Return the words and each text's first word index."""
        _, offsets, data = texts.buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
        is_start = np.zeros(text_starts[-1] + 1, bool)
        is_start[1:-1] = self._is_gap[
            _byte_pairs(np.frombuffer(data, np.uint8, text_starts[-1]))
        ]
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), data
        )
        return words, np.searchsorted(word_starts, text_starts)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self.vocabulary)

    @cached_property
    def _is_gap(self) -> np.ndarray:
        """Lookup table by byte pair: true if no piece contains the pair and its second byte can start a word."""
        second_byte = np.arange(2**16) % 256
        # Without byte fallback, adjacent unknown characters share one id and must not be split.
        is_boundary = (
            second_byte >> 6 != 0b10
            if self.vocabulary.byte_ids
            else second_byte == ord(" ")
        )
        is_boundary[
            _byte_pairs(
                np.frombuffer(SEPARATOR.join(self.vocabulary.pieces).encode(), np.uint8)
            )
        ] = False
        return is_boundary

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        surfaces = [piece.encode() for piece in self.vocabulary.pieces]
        for byte, piece_id in enumerate(self.vocabulary.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self.vocabulary.unknown_id] = self._processor.decode(
            [self.vocabulary.unknown_id]
        ).encode()
        return pa.array(surfaces, pa.binary())


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids``, empty for null or empty text. Each row is encoded independently, including duplicates.

    With ``verify``, the ids are decoded in the same pass and ``round_trip`` records whether the result matches the
    input. It is false if normalisation changes the text or the text contains the space marker U+2581.
    """

    def encode_batch(texts: list[str]) -> Columns:
        ids = model.encode(texts)
        return {
            "token_ids": ids,
            "round_trip": (
                [a == b for a, b in zip(texts, model.decode(ids))] if verify else []
            ),
        }

    schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    return with_struct_fields(docs, map_text_batches(encode_batch, schema, BLOCK_BYTES))


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the number of ids that `encode` produces, without sending the ids back to Spark."""

    def count_batch_tokens(texts: list[str]) -> Columns:
        return {"n_tokens": pc.list_value_length(model.encode(texts))}

    return with_struct_fields(
        docs, map_text_batches(count_batch_tokens, "n_tokens int", BLOCK_BYTES)
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column. A null sequence decodes to null.

    Control symbols produce no output, null and out-of-vocabulary ids are treated as unknown, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(sequences: pa.Array) -> pa.Array:
        return pa.array(model.decode(sequences), pa.string())

    return df.withColumn("text", F.arrow_udf(decode_batch, "string")("token_ids"))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
