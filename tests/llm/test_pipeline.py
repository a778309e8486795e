import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from martsmith.llm import jobs
from martsmith.sources.scratch import materialize
from tests.building import row_multiset, make_df
from tests.llm.texts import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, output_dir, texts: dict[int, str], labels: list[tuple]) -> str:
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).coalesce(1).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("empty"), {}, [])
    make_df(spark, "vec_id bigint, embedding array<float>", []).write.parquet(
        f"{tables_dir}/embeddings.parquet"
    )
    return tables_dir


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_file
):
    # The insults and the password are synthetic test data.
    clean_texts = {n: generate_text(n) for n in range(100)} | {
        100: generate_text(100, 3_000)
    }
    toxic_texts = {
        n: f"{generate_text(n)} You dolt, you dolt." for n in range(200, 231)
    }
    dirty_texts = {
        300: f"{clean_texts[100]} More.",
        301: f"{generate_text(301)}\n{clean_texts[1]}",
        302: f"{generate_text(302)} password=madeup123",
    }
    labels = [(n, int(n in toxic_texts)) for n in (*range(80), *range(200, 225))]
    tables_dir = write_tables(
        spark, tmp_path, clean_texts | toxic_texts | dirty_texts, labels
    )

    plan_df = corpus_pipeline.run(spark, tables_dir, f"{tables_dir}/out")
    expected_texts = clean_texts | {
        301: f"{generate_text(301)}\n",
        302: f"{generate_text(302)} password=[REDACTED]",
    }
    expected = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert row_multiset(
        spark.read.parquet(f"{tables_dir}/out/secret_scans")
    ) == row_multiset(expected)
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file)
    token_counts = {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in expected_texts.items()
    }
    assert dict(plan_df.groupBy("doc_id").sum("n_tokens").collect()) == token_counts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, odd_documents, empty_tables, name, stage
):
    result_df = materialize(stage(spark, odd_documents, empty_tables), name)
    if name == "packing":
        assert row_multiset(
            result_df.where("segment = 0 AND batch_id >= 0"), "doc_id"
        ) == row_multiset(odd_documents, "doc_id")
        return
    assert result_df.dtypes == odd_documents.dtypes
    if name == "simhash_near_dedup":
        assert row_multiset(result_df, "doc_id", "key") == row_multiset(
            [(n, "extra") for n in (1, 4, 5, 5, None, 8)]
        )
    else:
        assert row_multiset(result_df) == row_multiset(odd_documents)


@pytest.mark.parametrize(
    "job",
    [
        jobs.simhash_classes,
        jobs.language_predictions,
        jobs.nearest_embeddings,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.piece_encodings,
        jobs.quality_scores,
        jobs.secret_findings,
        jobs.training_batches,
        jobs.texts_without_repeats,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
