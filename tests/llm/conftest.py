from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.building import make_df
from tests.llm.texts import generate_text


@pytest.fixture(scope="session")
def sample_documents(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model",
            pytrace=False,
        )
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Build edge cases: null, empty and very long texts, null and duplicate ids, a duplicate row, and column names that may collide or need quoting."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, generate_text(4, 30_000)),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (5, generate_text(6)),
    ]
    rows += [(None, generate_text(7)), (None, None), (8, "\0 \ufeff😀 Ж")]
    conflicting_columns = "key KEY_ place finding found document computed repeats secrets fingerprint row `a.b`".split()
    docs_df = make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    return docs_df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'extra' AS {name}" for name in conflicting_columns),
    )
