"""Jobs that run the operators on full tables with production parameters.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, toxic)
and ``embeddings.parquet`` (vec_id, embedding). ``tokenizer`` is the path to a SentencePiece model and defaults to
``piece_bpe_32k.model`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import (
    language,
    packing,
    pieces,
    quality_model,
    quality_rules,
    repeated_spans,
    secret_scan,
    simhash,
    top_k,
    toxicity,
)

TOXICITY_THRESHOLD = 0.7


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its transitive near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        _read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with the margin as ``score``, and flag low-margin predictions as rejected.

    A quarter of the documents are ``held_out`` from training, so that accuracy can be evaluated on the result.
    """
    docs = _read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    return language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        F.col("language_margin").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each id divisible by ``query_every``.

    Components are first quantized by rounding down to steps of 1/64, which makes the scores exact integers.
    """
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and whether it is ``kept`` by the quality rules.

    ``base_failed`` flags documents rejected regardless of thresholds: under ten words, or over 20% of words in repeats.
    """
    base_failed = "(n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    return quality_rules.apply_rules(
        _read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"passed AND NOT {base_failed} AS kept",
        "failed_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag scores of at least 0.7. One third is ``held_out`` from training."""
    scored = toxicity.score_toxicity(
        _read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    encoded = pieces.encode(
        _read_table(spark, data_dir, "documents"),
        _load_piece_model(tokenizer),
        verify=True,
    )
    return encoded.selectExpr(
        "doc_id", "size(token_ids) AS n_tokens", "token_ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the unlabelled corpus, and flag scores of at least 0.5."""
    docs = _read_table(spark, data_dir, "documents")
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs))
    return scored.selectExpr(
        "doc_id", "quality_score AS score", "int(quality_score >= 0.5) AS predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists all matches as ``kind:start:end``, and ``value_spans`` locates the secret value within each match.
    Matches of the generic rules are also counted and hashed, so that two scans are easy to compare.
    """
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda match: match["kind"].isin(*kinds))

    def format_spans(matches: Column | str, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                matches, lambda m: F.concat_ws(":", m["kind"], m[start_field], m["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans("secrets", "secret_start").alias("value_spans"),
    )


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Split the documents into sequences of up to 2,048 tokens and assign each a batch and slot."""
    return plan_document_batches(_read_table(spark, data_dir, "documents"), tokenizer)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus, and return each document's remaining text and removed spans."""
    docs = _read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "length(text) AS length_before"
    )
    return repeated_spans.remove_duplicate_spans(docs).selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(length_before - length(text), 0)) AS n_removed_chars",
        "repeats",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the classifier used by `toxicity_scores`."""
    labels = _read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return toxicity.fit_toxicity(_read_table(spark, data_dir, "documents"), labels)


def plan_document_batches(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Build the batch plan for ``docs``. Each document counts an extra EOS token, so even an empty one gets a slot."""
    token_counts = pieces.count_tokens(
        docs.select("doc_id", "text"), _load_piece_model(tokenizer)
    )
    return packing.plan_batches(
        token_counts.selectExpr("doc_id", "n_tokens + 1 AS n_tokens")
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _load_piece_model(path: str | None) -> pieces.PieceModel:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return pieces.PieceModel.load(
        path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership by hashing the id, so splits are stable as the corpus grows. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(1, of=3)
