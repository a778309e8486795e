import random
import re

import pytest

from martsmith.llm import jobs, repeated_spans
from martsmith.llm.batches import sentence_bounds
from martsmith.llm.repeated_spans import SpanSize
from tests.building import row_multiset, make_df
from tests.llm.texts import collect_ordered_by_id, make_documents_df, generate_text


def test_sentences_split_at_terminal_punctuation_and_line_breaks():
    sentences = ["Pi is 3.14. ", '"Really?!"  ', "A heading\n\n", "你好。", "No stop"]
    text = "".join(sentences)
    assert sentence_bounds(text) == [
        *map(text.index, sentences),
        len(text),
    ] and sentence_bounds("") == [0]


def test_span_removal_matches_sequential_reference(spark, monkeypatch):
    rng, seen, expected = random.Random(1), set(), []
    corpus = [
        rng.choices([f"Sentence {n} 😀. " for n in range(7)], k=rng.randrange(12))
        for _ in range(80)
    ]
    for sentences in corpus:
        duplicate_indices = set()
        for i in range(len(sentences) - 2):
            if (span := tuple(sentences[i : i + 3])) in seen:
                duplicate_indices |= {i, i + 1, i + 2}
            seen.add(span)
        expected.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 600)
    docs_df = make_documents_df(
        spark, ["".join(sentences) for sentences in corpus]
    ).repartition(3)
    assert (
        collect_ordered_by_id(
            repeated_spans.remove_duplicate_spans(docs_df, SpanSize(min_words=1)),
            "text",
        )
        == expected
    )


def test_removes_long_duplicates_regardless_of_layout_and_keeps_short_phrases(
    spark, tmp_path
):
    long_sentence = generate_text(1, 60).replace(".", ",") + " end."
    short_tail_passage = generate_text(2, 40) + " A. B. C. D."
    common_phrases = "Hi. Yes. Thanks."
    texts = [
        f"{generate_text(10)} {long_sentence} {generate_text(11)} {short_tail_passage} {common_phrases}",
        f"{common_phrases} {generate_text(12)}",
    ]
    texts += [
        f"{generate_text(13)}\n{long_sentence}\n{generate_text(14)}",
        f"{short_tail_passage.replace(' ', '  ')} {generate_text(15)}",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(jobs.texts_without_repeats(spark, str(tmp_path)).collect())
    assert [row.text for row in rows] == [
        *texts[:2],
        f"{generate_text(13)}\n{generate_text(14)}",
        generate_text(15),
    ]
    assert [row.n_removed_chars for row in rows] == [
        len(text) - len(row.text) for row, text in zip(rows, texts)
    ]


def test_removes_duplicate_passages_over_fifty_words_at_any_offset(spark):
    rng, texts, passages = random.Random(2), [], []
    for passage_id in range(150):
        terminators = [""] * rng.choice([5, 15, 40, 10_000]) + [".", "!\n"]
        passages.append(
            [
                f"é{passage_id}😀{i}{rng.choice(terminators)}"
                for i in range(rng.choice([51, 52, 60, 130]))
            ]
        )
        for copy_id in range(2):
            unique_words = [
                f"own{passage_id}-{copy_id}-{i}{rng.choice(terminators)}"
                for i in range(rng.randrange(80))
            ]
            offset = rng.randint(0, len(unique_words))
            texts.append(
                rng.choice([" ", "\u00a0", " \t"]).join(
                    unique_words[:offset] + passages[-1] + unique_words[offset:]
                )
            )
    deduplicated = collect_ordered_by_id(
        repeated_spans.remove_duplicate_spans(
            make_documents_df(spark, texts).repartition(3)
        ),
        "text",
    )

    assert deduplicated[::2] == texts[::2]
    for passage, before, after in zip(passages, texts[1::2], deduplicated[1::2]):
        words, remaining_text = " ".join(passage).split(), " ".join(after.split())
        assert not any(
            " ".join(words[i : i + 51]) in remaining_text
            for i in range(len(words) - 50)
        )
        assert re.findall(r"own\S+", after) == re.findall(r"own\S+", before)
        assert set(after.split()) <= set(before.split())


@pytest.mark.parametrize(
    "refrain", ["echo ", "tick tock ", "one two three four five six seven "]
)
def test_removes_long_periodic_span_seen_in_earlier_document(spark, refrain):
    texts = [
        f"{generate_text(n)} Then {n} {refrain * 400}and {n}. {generate_text(n + 10)}"
        for n in range(3)
    ]
    first, *rest = collect_ordered_by_id(
        repeated_spans.remove_duplicate_spans(
            make_documents_df(spark, texts).repartition(3)
        ),
        "text",
    )
    assert first == texts[0]
    for n, text in enumerate(rest, 1):
        assert text.startswith(generate_text(n)) and text.endswith(
            generate_text(n + 10)
        )
        assert sum(word in refrain.split() for word in text.split()) <= 50


def test_output_overwrites_existing_column_case_insensitively(spark):
    docs_df = make_documents_df(spark, [generate_text(1), generate_text(1)]).selectExpr(
        "*", "'extra' AS cuts"
    )
    spans_df = repeated_spans.find_duplicate_spans(docs_df, column="Cuts")
    assert spans_df.columns == ["doc_id", "text", "Cuts"] and collect_ordered_by_id(
        spans_df, "size(Cuts) > 0"
    ) == [False, True]


def test_preserves_unique_texts_without_punctuation_or_words(spark):
    texts = [
        "echo " * 500,
        generate_text(1, 5_000).replace(".", ""),
        "\n 你好。再见。\0\x1c",
        " ",
        "",
        None,
    ]
    assert (
        collect_ordered_by_id(
            repeated_spans.remove_duplicate_spans(
                make_documents_df(spark, texts).repartition(6)
            ),
            "text",
        )
        == texts
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, generate_text(1)),
        (9, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (9, generate_text(2)),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = repeated_spans.deduplicate_passages(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert row_multiset(deduplicated_df) == row_multiset(rows[2:])
