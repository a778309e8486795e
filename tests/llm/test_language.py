import zlib

import pytest

from martsmith.llm import jobs, language
from tests.building import make_df
from tests.llm.texts import collect_ordered_by_id, make_documents_df, generate_text

LATIN_TO_GREEK = str.maketrans("abdefghiklmnoprstuvw", "αβδεφγηικλμνοπρστυψω")


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [("latin", generate_text(n)) for n in range(20)] + [
        ("greek", generate_text(n).lower().translate(LATIN_TO_GREEK)) for n in range(20)
    ]
    train_df = make_df(
        spark,
        "lang string, text string",
        [*rows, *rows, (None, "ignored"), ("mute", None)],
    )
    return language.fit_language_model(train_df, documents=10, dictionary_bytes=4_000)


def test_predicts_language_of_held_out_documents(spark, data_dir, sample_documents):
    rows = jobs.language_predictions(spark, data_dir).collect()
    assert len(rows) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [
        row.lang_pred == sample_documents[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_dictionaries_respect_size_limit(model):
    assert list(model.dictionaries) == ["greek", "latin"]
    assert all(2_000 < len(content) <= 4_001 for content in model.dictionaries.values())


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_greek = generate_text(30, 2_000) + generate_text(
        31, 20_000
    ).lower().translate(LATIN_TO_GREEK)
    texts = [generate_text(32).upper(), mostly_greek, None, "", "12 + ² 😀"]
    predictions_df = language.identify_languages(make_documents_df(spark, texts), model)
    assert collect_ordered_by_id(predictions_df, "language") == [
        "latin",
        "greek",
        "und",
        "und",
        "und",
    ]


def test_low_margin_is_undetermined_and_ties_resolve_to_first_language(spark, model):
    tied_model = language.LanguageModel(
        dict.fromkeys("ab", model.dictionaries["latin"])
    )
    predictions_df = language.identify_languages(
        make_documents_df(spark, [generate_text(33)]).selectExpr(
            "text", "1 AS Language"
        ),
        tied_model,
    )
    assert predictions_df.drop("text").first().asDict() == {
        "closest_language": "a",
        "language_margin": 0,
        "language": "und",
    }
