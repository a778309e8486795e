"""Synthetic text helpers for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo wu pan der gil".split()
FUNCTION_WORDS = "the of and to a in is".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text in ten-word sentences, distinct for each seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if n % 3 == 1
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for n in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).coalesce(2)


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(
            df.selectExpr("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
