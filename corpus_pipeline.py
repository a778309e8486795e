"""Pipeline from raw documents to training batches: toxicity filtering, deduplication, secret redaction and packing.

Every stage takes the Spark session, the output of the previous stage, and the source table directory.
All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.llm import jobs
from martsmith.llm.repeated_spans import deduplicate_passages
from martsmith.llm.secret_scan import redact_secrets
from martsmith.llm.simhash import drop_near_duplicates
from martsmith.llm.toxicity import drop_toxic
from martsmith.sources.scratch import new_scratch_path, scratch_scope


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Duplicate rows share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop fully duplicated documents. Null and empty texts are kept."""
    return deduplicate_passages(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and texts without credentials are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to batches. A null or empty text counts as a single EOS token."""
    return jobs.plan_document_batches(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("secret_scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the batch plan.

    Each stage is checkpointed as Parquet in a new directory named after it, so losing an executor only reruns that
    executor's tasks. Pass ``output_dir`` to keep the outputs: ``secret_scans`` contains the texts that the plan
    refers to. By default they are stored in scratch space until the application ends.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
