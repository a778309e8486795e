import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from martsmith.llm import jobs, quality_model, sql
from martsmith.llm.quality_rules import Rule, apply_rules
from tests.building import row_multiset, get_physical_plan
from tests.llm.texts import collect_ordered_by_id, make_documents_df, generate_text


def reference_counts(text: str | None) -> list[int]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_rule_job_matches_sql_without_shuffle_or_python_udfs(
    spark, data_dir, sample_labels
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql.TEXT_COUNTS).fetchall()
    result_df = jobs.quality_verdicts(spark, data_dir)
    rows = result_df.collect()
    assert row_multiset([row[:7] for row in rows]) == row_multiset(expected)
    assert not re.search("Exchange|Python|Generate", get_physical_plan(result_df))
    correct = [
        row.kept == sample_labels[row.doc_id]["quality"]
        for row in rows
        if row.doc_id in sample_labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "\n \n \n",
        "a\r\na\na",
        "😀 #<>\x85",
        "a a a a a",
        "a a a a a a",
        generate_text(1, 50_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\t", "| ", "\v"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    counts_expr = "array(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"
    assert collect_ordered_by_id(
        apply_rules(make_documents_df(spark, texts)), counts_expr
    ) == [reference_counts(text) for text in texts]


def test_low_quality_texts_fail_expected_rules(spark):
    clean_text = generate_text(1)
    cases = {
        clean_text: [],
        None: ["length", "word_length"],
        clean_text.upper(): ["capitals"],
        clean_text.replace(".", "##."): ["symbols"],
        " ".join(word for word in clean_text.split() if len(word) > 4): ["stop_words"],
        f"{clean_text} {clean_text}": ["repeated_words"],
        clean_text + "\nMenu" * 3: ["repeated_lines"],
        "- " + clean_text.replace(". ", ".\n- "): ["bullet_lines"],
        clean_text.replace(". ", "...\n"): ["ellipsis_lines"],
    }
    assert collect_ordered_by_id(
        apply_rules(make_documents_df(spark, list(cases))), "failed_rules"
    ) == list(cases.values())


def test_rule_bounds_are_inclusive_and_output_overwrites_existing_column(spark):
    docs_df = make_documents_df(spark, ["a", "a b", "a b c", "a b c d"]).selectExpr(
        "*", "'old' AS passed"
    )
    assert collect_ordered_by_id(
        apply_rules(docs_df, [Rule("size", "n_words", 2, 3)]), "passed"
    ) == [False, True, True, False]


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = quality_model.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.75, abs=0.015)
    with pytest.warns(RuntimeWarning, match="didn't converge"):
        quality_model.fit_label_model(votes, np.ones(len(votes)), max_steps=1)


def test_weakly_supervised_scorer_agrees_with_unseen_labels(
    spark, data_dir, sample_labels
):
    predicted = {
        row.doc_id: row.predicted
        for row in jobs.quality_scores(spark, data_dir).collect()
    }
    for quality in (0, 1):
        correct = [
            predicted[doc_id] == quality
            for doc_id, label in sample_labels.items()
            if label["quality"] == quality
        ]
        assert sum(correct) >= 0.9 * len(correct)


def test_scorer_trains_on_edge_cases_and_scores_blank_text_as_zero(odd_documents):
    scored_df = quality_model.score_quality(
        odd_documents, quality_model.fit_quality(odd_documents)
    )
    assert scored_df.columns == [*odd_documents.columns, "quality_score"]
    for row in scored_df.collect():
        assert (
            0 < row.quality_score <= 1
            if row.text and row.text.split()
            else row.quality_score == 0
        )
