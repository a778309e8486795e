"""Compression-based language identification: a text compresses best with a dictionary of its own language.

Each language has a Zstandard raw-content dictionary built from phrases in labelled documents. Texts are split into
chunks that are compressed independently, so that the end of a long text has the same weight as its start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import Columns, map_text_batches
from martsmith.llm.corpus import sanitize_text, with_struct_fields
from martsmith.llm.sampling import bounded_sample
from martsmith.sources.scratch import materialize

UNDETERMINED = "und"

# Matches up to 48 characters, starting with a letter and ending at a word boundary where possible.
PHRASE_PATTERN = r"(?s)\p{L}.{0,47}(?!\S)|\p{L}\S{0,47}"

# Digits, punctuation and control characters carry little information about the language.
ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

CHUNK_BYTES = 4_096
COMPRESSION_LEVEL = 5

# Zstandard stores very short inputs uncompressed with any dictionary. Compressible padding forces it to encode them.
PADDING = bytes(48)

# Loading a dictionary costs as much as compressing a text of the same size, so use large blocks to amortize it.
BLOCK_BYTES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Zstandard raw-content dictionaries, keyed by language."""

    dictionaries: Mapping[str, bytes]

    def sizes(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's compressed size in bytes with each dictionary, minus the overhead of an empty input."""
        normalized = [_normalize_text(text) for text in texts]
        chunked_texts = [
            [
                text[i : i + CHUNK_BYTES] + PADDING
                for i in range(0, len(text), CHUNK_BYTES)
            ]
            for text in normalized
        ]
        sizes = np.zeros((len(texts), len(self.dictionaries)))
        for lang_idx, dictionary in enumerate(self.dictionaries.values()):
            compress = _build_compressor(dictionary).compress
            overhead = len(compress(PADDING))
            sizes[:, lang_idx] = [
                sum(len(compress(chunk)) - overhead for chunk in chunks)
                for chunks in chunked_texts
            ]
        return sizes.clip(min=1)


def fit_language_model(
    docs: DataFrame, documents: int = 1_000, dictionary_bytes: int = 2**18
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from a sample of its ``text`` values. Rows with a null ``lang`` are ignored.

    For each language, samples at most ``documents`` distinct texts, then at most ``dictionary_bytes`` of distinct
    phrases from across them. Only these phrases are collected to the driver, for at most 1,000 languages.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    sample = bounded_sample(labelled, documents, strata=["lang"])
    phrases = sample.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(PHRASE_PATTERN), 0)).alias(
            "phrase"
        ),
    )
    phrase_sample = bounded_sample(
        materialize(phrases, "phrases"),
        dictionary_bytes,
        F.octet_length("phrase") + 1,
        ["lang"],
    )
    phrase_table = phrase_sample.withColumn("draw", F.hash("phrase")).toArrow()
    shuffled = phrase_table.sort_by([("draw", "ascending"), ("phrase", "ascending")])
    by_language = (
        shuffled.group_by("lang", use_threads=False)
        .aggregate([("phrase", "list")])
        .sort_by("lang")
    )
    return LanguageModel(
        {
            row["lang"]: _normalize_text(" ".join(row["phrase_list"]))
            for row in by_language.to_pylist()
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add the columns ``closest_language``, ``language_margin`` and ``language`` (the final prediction).

    The margin (0 to 1) is the fraction of bytes that the closest language saves over the second closest, or 1 for a
    single-language model. Below ``min_margin`` the prediction is rejected and ``language`` is ``und``. Ties are
    broken alphabetically and have margin 0. Null text, text without letters, or an empty model gives ``und`` in
    both columns and margin 0. Each row is classified independently.
    """
    names = np.array([*model.dictionaries, UNDETERMINED])

    def predict_batch(texts: list[str]) -> Columns:
        closest = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        valid_idx = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_idx and model.dictionaries:
            sizes = np.column_stack(
                [
                    model.sizes([texts[i] for i in valid_idx]),
                    np.full(len(valid_idx), np.inf),
                ]
            )
            best_size, second_best_size = np.sort(sizes)[:, :2].T
            closest[valid_idx], margin[valid_idx] = (
                sizes.argmin(axis=1),
                1 - best_size / second_best_size,
            )
        predicted = np.where(margin >= min_margin, closest, -1)
        return {
            "closest_language": names[closest],
            "language_margin": margin,
            "language": names[predicted],
        }

    fields = "closest_language string, language_margin double, language string"
    return with_struct_fields(
        docs, map_text_batches(predict_batch, fields, BLOCK_BYTES)
    )


def _normalize_text(text: str) -> bytes:
    """Return the lowercased words joined by single spaces, with a leading and a trailing space."""
    return b" ".join(
        [b"", *text.lower().encode().translate(ASCII_NON_LETTERS_TO_SPACE).split(), b""]
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
