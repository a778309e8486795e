"""A weakly supervised quality classifier (Ratner et al., "Data Programming", 2016).

Overlapping labelling functions vote on each document or abstain. Expectation-maximisation over the whole corpus
estimates their accuracies from their agreement, mapping each vote pattern to a probability that the text is good.
These soft labels train a linear classifier on hashed words and word shapes, so inference needs no labelling functions.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import (
    HASH_MULTIPLIER,
    Columns,
    TokenizedTexts,
    build_list_array,
    map_text_batches,
)
from martsmith.llm.corpus import sanitize_text, with_struct_fields
from martsmith.llm.linear import SparseMatrix, fit_logistic, sigmoid
from martsmith.llm.quality_rules import apply_rules
from martsmith.llm.sampling import bounded_sample

GOOD, POOR = 1, -1

# Each labelling function either votes or abstains, so at most 2**16 vote patterns are collected to the driver.
MAX_LABELLING_FUNCTIONS = 16

# Prior accuracy of each labelling function, and the weight of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10

HASH_BITS = 16
HASHED_CHARACTERS = 16


@dataclass(frozen=True)
class LabellingFunction:
    """Casts ``vote`` if ``condition``, a SQL predicate on `quality_rules` metrics, is true; otherwise abstains."""

    name: str
    vote: int
    condition: str


LABELLING_FUNCTIONS = (
    LabellingFunction("fragment", POOR, "n_words < 10"),
    LabellingFunction("symbols", POOR, "symbol_ratio > 0.1"),
    LabellingFunction("few_letters", POOR, "non_letter_ratio > 0.2"),
    LabellingFunction("shouting", POOR, "capital_ratio > 0.4"),
    LabellingFunction("no_grammar", POOR, "n_words >= 30 AND stop_word_ratio < 0.05"),
    LabellingFunction("repeated_phrases", POOR, "repeat_word_ratio > 0.3"),
    LabellingFunction(
        "small_vocabulary",
        POOR,
        "n_words >= 10 AND n_distinct_words < 2 * sqrt(n_words)",
    ),
    LabellingFunction("repeated_lines", POOR, "dup_line_ratio > 0.4"),
    LabellingFunction(
        "grammar",
        GOOD,
        "stop_word_ratio BETWEEN 0.15 AND 0.6 AND distinct_word_ratio > 0.3",
    ),
    LabellingFunction(
        "sentences",
        GOOD,
        "capital_ratio BETWEEN 0.005 AND 0.1 AND n_symbols = 0 AND repeat_word_ratio < 0.3",
    ),
    LabellingFunction(
        "plain_and_varied",
        GOOD,
        "n_words >= 20 AND non_letter_ratio < 0.08 AND repeat_word_ratio < 0.1",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labelling function and the class prior for good documents."""

    accuracies: np.ndarray
    good_share: float

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes, assuming conditionally independent labelling functions."""
        return sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights by hash bucket, plus each labelling function's estimated accuracy for reference."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        features = _extract_features(texts)
        has_words = np.bincount(features.row, minlength=len(texts)) > 0
        return has_words * sigmoid(features.times(self.weights) + self.bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` in [0, 1], computed only from the row's full text. Texts with no words score 0."""
    return with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: {"quality_score": model.scores(texts)}, "quality_score double"
        ),
    )


def fit_quality(
    docs: DataFrame,
    labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_bytes: int = 12_000_000,
    ridge: float = 1e-5,
) -> QualityModel:
    """Estimate labelling function accuracies on all of ``docs``, then train the classifier on a sample.

    The sample holds distinct texts totalling at most ``sample_bytes``, with each text's cost capped at the number of
    hash buckets. This budget also bounds the number of feature values. Null and empty texts receive votes but are
    excluded from training; if there are no other texts, the classifier predicts 0.5. Only ``text`` is read.
    """
    if not 0 < len(labelling_fns) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    texts_df = docs.select(sanitize_text().alias("text"))
    vote_patterns = (
        _with_votes(texts_df, labelling_fns).groupBy("votes").count().toArrow()
    )
    label_model = fit_label_model(
        _vote_matrix(vote_patterns, labelling_fns), vote_patterns["count"].to_numpy()
    )

    def aggregate_features(texts: list[str]) -> Columns:
        features = _extract_features(texts)
        flat_indices, inverse = np.unique(
            features.row * features.width + features.column, return_inverse=True
        )
        row, column = np.divmod(flat_indices, features.width)
        value = np.bincount(inverse, features.value).astype(np.float32)
        return {
            "column": build_list_array(row, column, len(texts)),
            "value": build_list_array(row, value, len(texts)),
        }

    cost = F.least(F.octet_length("text") + 1, F.lit(2**HASH_BITS))
    sample_df = _with_votes(
        bounded_sample(texts_df.where("text != ''"), sample_bytes, cost), labelling_fns
    )
    features_df = with_struct_fields(
        sample_df,
        map_text_batches(aggregate_features, "column array<int>, value array<float>"),
    )
    training_table = features_df.drop("text").toArrow()
    weights, bias = fit_logistic(
        SparseMatrix.of_lists(
            training_table["column"], training_table["value"], 2**HASH_BITS
        ),
        label_model.posteriors(_vote_matrix(training_table, labelling_fns)),
        lambda weights: (ridge * (weights @ weights), 2 * ridge * weights),
    )
    accuracies = {
        fn.name: float(accuracy)
        for fn, accuracy in zip(labelling_fns, label_model.accuracies)
    }
    return QualityModel(weights, bias, accuracies)


def fit_label_model(
    votes: np.ndarray,
    doc_counts: np.ndarray,
    max_steps: int = 10_000,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Run expectation-maximisation on patterns of ``votes`` (1, -1 or 0), weighted by ``doc_counts``.

    Stops when every estimate changes by less than ``tolerance``, and warns if ``max_steps`` is reached first.
    """
    model = LabelModel(np.full(votes.shape[1], PRIOR_ACCURACY), 0.5)
    vote_counts = doc_counts @ (votes != 0)
    for _ in range(max_steps):
        expected_good = doc_counts * model.posteriors(votes)
        expected_correct = expected_good @ (votes == GOOD) + (
            doc_counts - expected_good
        ) @ (votes == POOR)
        accuracies = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            vote_counts + PRIOR_VOTES
        )
        previous = model
        model = LabelModel(
            accuracies, (expected_good.sum() + 1) / (doc_counts.sum() + 2)
        )
        if (
            max(
                *abs(accuracies - previous.accuracies),
                abs(model.good_share - previous.good_share),
            )
            < tolerance
        ):
            return model
    warnings.warn(
        f"the labellers' accuracies didn't converge in {max_steps} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return model


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _with_votes(
    texts_df: DataFrame, labelling_fns: Sequence[LabellingFunction]
) -> DataFrame:
    votes = F.array(
        *(F.when(F.expr(fn.condition), fn.vote).otherwise(0) for fn in labelling_fns)
    )
    return apply_rules(texts_df, rules=()).select("text", votes.alias("votes"))


def _vote_matrix(
    table: pa.Table, labelling_fns: Sequence[LabellingFunction]
) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(labelling_fns))


def _extract_features(texts: Sequence[str]) -> SparseMatrix:
    """Extract two hashed features per word, the word itself and its shape, each weighted by 1 / the text's word count.

    The shape encodes the classes of the first and last characters, and whether the word repeats the previous one.
    """
    words = TokenizedTexts.of(texts, lambda characters: ~np.strings.isspace(characters))
    word_hashes = np.zeros(len(words.start), np.uint64)
    for _, word_indices, prefix_hashes in words.beginnings(HASHED_CHARACTERS):
        word_hashes[word_indices] = prefix_hashes
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        words.text[1:] == words.text[:-1]
    )
    shape = (
        _classify_characters(words.characters[words.start]) << 22
        | _classify_characters(words.characters[words.end - 1])
    ) << 1 | is_repeat

    column = np.append(word_hashes, shape * HASH_MULTIPLIER) >> (64 - HASH_BITS)
    row = np.tile(words.text, 2)
    return SparseMatrix(
        row,
        column.astype(np.intp),
        1 / np.bincount(words.text)[row],
        len(texts),
        2**HASH_BITS,
    )


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    """Return code points, mapping uppercase letters to ``A``, other letters to ``a`` and digits to ``0``."""
    masks = [
        predicate(characters)
        for predicate in (np.strings.isupper, np.strings.isalpha, np.strings.isdigit)
    ]
    return np.select(masks, ["A", "a", "0"], characters).view("<u4").astype(np.uint64)
