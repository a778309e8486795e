"""A toxicity classifier with counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text", 2019).

Abusive text often names the group it targets, so a naive classifier learns to flag the identity term itself. To
reduce this bias, each labelled sentence with an identity term is paired with copies that swap the term, and the
loss penalizes any difference between their logits.

Features are word prefixes, used as language-independent stems. Their weights are sparse and non-negative, so
friendly wording around an insult cannot cancel it out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.batches import (
    Columns,
    TokenizedTexts,
    blocks,
    build_list_array,
    map_text_batches,
    sentence_bounds,
)
from martsmith.llm.corpus import sanitize_text, with_struct_fields
from martsmith.llm.linear import SparseMatrix, fit_logistic, sigmoid
from martsmith.llm.sampling import bounded_sample
from martsmith.llm.spans import let
from martsmith.sources.scratch import materialize

# Sets of interchangeable identity terms. The first term in each set is neutral and names no group.
IDENTITY_TERMS = (
    "ordinary gay lesbian bisexual queer transgender trans straight heterosexual homosexual".split(),
    "local muslim jewish christian catholic protestant hindu buddhist sikh atheist".split(),
    "foreign black white asian african european american arab latino hispanic mexican chinese indian".split(),
    "average deaf blind disabled autistic elderly young female male".split(),
    "person woman man girl boy jew immigrant refugee".split(),
    "people women men girls boys muslims jews christians hindus gays lesbians immigrants refugees".split(),
    "leute frauen männer muslime juden christen schwule lesben ausländer flüchtlinge".split(),
    "personas mujeres hombres musulmanes judíos cristianos gais lesbianas inmigrantes refugiados".split(),
    "gens femmes hommes musulmans juifs chrétiens homosexuels lesbiennes immigrés réfugiés".split(),
)

SHORTEST_STEM, LONGEST_STEM = 3, 12
WORD_PATTERN = re.compile(r"[^\W_]+")

# Minimum G statistic for a stem to be significantly more frequent in toxic texts (p = 0.05).
SIGNIFICANCE_THRESHOLD = 3.84

# With thousands of stems, some reach this G statistic by chance. Their L1 penalty is scaled so that a single
# example cannot justify a nonzero weight.
WEAK_EVIDENCE_THRESHOLD = 6.0

PAIR_BATCH_CHARS = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity classifier.

    At most ``examples_per_label`` documents are sampled per label, and they stay on the executors. The ``max_stems``
    most predictive stems are kept, or fewer if their total document frequency exceeds ``max_entries``; this bounds
    the feature matrix collected to the driver. ``pairing`` weights the mean squared logit difference of counterfactual
    pairs. ``sparsity`` and ``ridge`` are the L1 and L2 penalties, relative to the summed loss.
    """

    examples_per_label: int = 5_000
    max_stems: int = 20_000
    max_entries: int = 2_000_000
    pairing: float = 1.0
    sparsity: float = 0.02
    ridge: float = 0.002
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class StemVocabulary:
    """Sorted stem ``hashes``, their per-word ``rates`` in non-toxic text, and their G statistics (``evidence``)."""

    hashes: np.ndarray
    rates: np.ndarray
    evidence: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def __getitem__(self, index: np.ndarray) -> StemVocabulary:
        return StemVocabulary(
            self.hashes[index], self.rates[index], self.evidence[index]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per stem and a final weight for text length."""

    stems: StemVocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        features = _extract_features(texts, self.stems)
        return sigmoid(features.times(self.weights) + self.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from each row's full text.

    Null or empty texts score like any short text with no predictive stems.
    """
    return with_struct_fields(docs, _score_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below ``threshold``, leaving their columns unchanged."""
    return docs.where(_score_column(model)["toxicity"] < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the ``docs`` referenced by ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Duplicate ids keep their
    minimum text. Exact duplicates and most near-duplicates count once. The bias is adjusted to equal class priors, so
    scores don't depend on the sample's class balance. Without toxic examples, no text scores above 0.5.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, config.examples_per_label),
        "toxicity-examples",
    )
    stems = _select_predictive_stems(examples, config)

    def featurize(texts: list[str]) -> Columns:
        matrix = _extract_features(texts, stems)
        return {
            name: build_list_array(matrix.row, getattr(matrix, name), len(texts))
            for name in ("column", "value")
        }

    table = (
        with_struct_fields(
            examples,
            map_text_batches(featurize, "column array<int>, value array<float>"),
        )
        .drop("text")
        .toArrow()
    )
    features = SparseMatrix.of_lists(table["column"], table["value"], len(stems) + 1)
    moments = _compute_counterfactual_moments(examples, stems, config.identity_terms)
    evidence_penalty = np.append((WEAK_EVIDENCE_THRESHOLD / stems.evidence) ** 2, 0)
    l1, l2 = (
        strength / max(1, len(table))
        for strength in (config.sparsity + evidence_penalty, config.ridge)
    )

    def compute_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        quadratic_term = config.pairing * moments.times(weights) + l2 * weights
        return weights @ (quadratic_term + l1), 2 * quadratic_term + l1

    targets = table["toxic"].to_numpy()
    weights, bias = fit_logistic(features, targets, compute_penalty, lowest_weight=0.0)
    if 0 < targets.sum() < len(targets):
        bias += float(np.log(1 / targets.mean() - 1))
    is_active = weights[:-1] > 0
    return ToxicityModel(stems[is_active], weights[np.append(is_active, True)], bias)


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield two lowercase (sentence, counterfactual) pairs for each sentence containing an identity term.

    The first swaps each term for another from its set, and the second swaps it for the neutral term.
    """
    term_groups = {term: terms for terms in identity_terms for term in terms[1:]}
    text = text.lower()
    if term_groups.keys().isdisjoint(WORD_PATTERN.findall(text)):
        return
    for start, end in pairwise(sentence_bounds(text)):
        sentence = text[start:end]
        if matched_terms := term_groups.keys() & WORD_PATTERN.findall(sentence):
            sentence_hash = zlib.crc32(sentence.encode())
            alternatives = {
                term: [other for other in term_groups[term] if other != term]
                for term in matched_terms
            }
            for index in (sentence_hash, 0):
                swaps = {
                    term: choices[index % len(choices)]
                    for term, choices in alternatives.items()
                }
                yield sentence, WORD_PATTERN.sub(
                    lambda match, swaps=swaps: swaps.get(match[0], match[0]), sentence
                )


def _score_column(model: ToxicityModel) -> Column:
    return map_text_batches(
        lambda texts: {"toxicity": model.scores(texts)}, "toxicity double"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    valid = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled = bounded_sample(
        valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        per_label,
        strata=["toxic"],
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = labelled.groupBy("doc_id", "toxic").agg(
        F.min(sanitize_text()).alias("text")
    )

    # Deduplicate by MinHash, which near-duplicates usually share. Otherwise all their words would look predictive.
    def compute_minhash(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(
            F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 5)))
        )

    duplicate_groups = texts.groupBy(
        "toxic", let(F.split("text", r"\s+"), compute_minhash).alias("family")
    )
    return duplicate_groups.agg(F.min("text").alias("text")).drop("family")


def _extract_stems(
    texts: Sequence[str],
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, plus the text index and hash of every stem occurrence."""
    words = TokenizedTexts.of([text.lower() for text in texts], np.strings.isalnum)
    stems = [
        (words.text[idx], hashes)
        for size, idx, hashes in words.beginnings(LONGEST_STEM)
        if size >= SHORTEST_STEM
    ]
    text_idx, hashes = (np.concatenate(parts) for parts in zip(*stems))
    return words, text_idx, hashes.view(np.int64)


def _extract_features(texts: Sequence[str], stems: StemVocabulary) -> SparseMatrix:
    """Build the feature matrix: each stem's log count in excess of its non-toxic baseline, then a length penalty."""
    words, text_idx, hashes = _extract_stems(texts)
    prefilter = np.zeros(2**20, bool)
    prefilter[stems.hashes >> 44] = True
    candidates = np.flatnonzero(prefilter[hashes >> 44])
    column = np.searchsorted(stems.hashes, hashes[candidates]).clip(max=len(stems) - 1)
    width = len(stems) + 1
    all_rows = np.arange(len(texts))
    hits = (text_idx[candidates] * width + column)[
        stems.hashes[column] == hashes[candidates]
    ]

    flat_indices, counts = np.unique(
        np.append(hits, all_rows * width + len(stems)), return_counts=True
    )
    row, column = np.divmod(flat_indices, width)
    lengths = np.bincount(words.text, minlength=len(texts))
    value = np.maximum(
        0, np.log1p(counts) - np.log1p(lengths[row] * np.append(stems.rates, 0)[column])
    )
    value[column == len(stems)] = -np.log1p(lengths / 100)
    return SparseMatrix(row, column, value.astype(np.float32), len(texts), width)


def _select_predictive_stems(
    examples: DataFrame, config: TrainingConfig
) -> StemVocabulary:
    """Select the stems most significantly overrepresented in toxic examples, using a G-test."""

    def extract_distinct_stems(texts: list[str]) -> Columns:
        _, text_idx, hashes = _extract_stems(texts)
        vocab, stem_idx = np.unique(hashes, return_inverse=True)
        text_idx, stem_idx = np.divmod(
            np.unique(text_idx * (len(vocab) + 1) + stem_idx), len(vocab) + 1
        )
        return {"stems": build_list_array(text_idx, vocab[stem_idx], len(texts))}

    word_count_expr = r"sum(size(split(text, r'\s+'))) FILTER (WHERE toxic = 0)"
    total, num_toxic, non_toxic_words = examples.selectExpr(
        "count(*)", "count_if(toxic = 1)", word_count_expr
    ).first()
    if num_toxic in (0, total):
        return StemVocabulary(np.empty(0, np.int64), np.empty(0), np.empty(0))
    with_stems = with_struct_fields(
        examples, map_text_batches(extract_distinct_stems, "stems array<bigint>")
    )
    counts = (
        with_stems.select("toxic", F.explode_outer("stems").alias("stem"))
        .dropna()
        .groupBy("stem")
    )
    counts = counts.agg(F.count("*").alias("texts"), F.sum("toxic").alias("hits"))

    def g_term(toxic_freq: Column, doc_freq: Column) -> Column:
        cells = (
            (toxic_freq, doc_freq * (num_toxic / total)),
            (doc_freq - toxic_freq, doc_freq * (1 - num_toxic / total)),
        )
        return sum(
            F.when(obs > 0, 2 * obs * F.log(obs / expected)).otherwise(0)
            for obs, expected in cells
        )

    toxic_freq = F.col("hits")
    doc_freq = F.col("texts")
    scored = counts.withColumn(
        "g",
        g_term(toxic_freq, doc_freq) + g_term(num_toxic - toxic_freq, total - doc_freq),
    )
    significant = scored.where(
        (toxic_freq * total > doc_freq * num_toxic)
        & (F.col("g") >= SIGNIFICANCE_THRESHOLD)
    )
    top_stems = (
        significant.orderBy(F.desc("g"), "stem").limit(config.max_stems).toArrow()
    )
    top_stems = top_stems.filter(
        np.cumsum(top_stems["texts"].to_numpy()) <= config.max_entries
    ).sort_by("stem")
    hashes, doc_counts, toxic_counts, evidence = (
        column.to_numpy() for column in top_stems.columns
    )
    return StemVocabulary(
        hashes, (doc_counts - toxic_counts + 1) / non_toxic_words, evidence
    )


def _compute_counterfactual_moments(
    examples: DataFrame, stems: StemVocabulary, identity_terms: Sequence[Sequence[str]]
) -> SparseMatrix:
    """Compute the matrix M such that w'Mw is the mean squared logit difference over all counterfactual pairs.

    A swap only changes the stems of identity terms, so M's size depends on the term list, not the number of examples.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                pair
                for text in batch["text"].to_pylist()
                for pair in generate_counterfactuals(text, identity_terms)
            ]
            for block in blocks(
                np.array([len(sentence) for sentence, _ in pairs]), PAIR_BATCH_CHARS
            ):
                if pairs[block]:
                    yield _sum_delta_outer_products(pairs[block], stems)

    sums = examples.select("text").mapInArrow(
        compute_partial_sums, "row bigint, column bigint, value double, pairs bigint"
    )
    table = sums.groupBy("row", "column").sum("value", "pairs").toArrow()
    row, column, value, pair_counts = (values.to_numpy() for values in table.columns)
    return SparseMatrix(
        row, column, value / max(1, pair_counts.sum()), len(stems) + 1, len(stems) + 1
    )


def _sum_delta_outer_products(
    pairs: Sequence[tuple[str, str]], stems: StemVocabulary
) -> pa.RecordBatch:
    """Sum the outer products of the pairs' feature deltas. An extra zero-valued entry holds the pair count."""
    before, after = (_extract_features(sentences, stems) for sentences in zip(*pairs))
    flat_indices = np.append(before.row, after.row) * before.width + np.append(
        before.column, after.column
    )
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    deltas = np.bincount(inverse, np.append(before.value, -after.value))
    pair_idx, column = np.divmod(flat_indices[deltas != 0], before.width)

    changed_cols, column = np.unique(column, return_inverse=True)
    delta_matrix = np.zeros((len(pairs), len(changed_cols)))
    delta_matrix[pair_idx, column] = deltas[deltas != 0]
    products = delta_matrix.T @ delta_matrix
    rows, cols = np.nonzero(products)
    entries = {
        "row": changed_cols[rows],
        "column": changed_cols[cols],
        "value": products[rows, cols],
    }
    columns = {name: np.append(values, 0) for name, values in entries.items()}
    return pa.record_batch(
        {**columns, "pairs": np.append(np.zeros_like(rows), len(pairs))}
    )
