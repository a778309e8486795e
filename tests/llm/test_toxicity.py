import zlib

import pytest

from martsmith.llm import jobs, toxicity
from tests.building import make_df
from tests.llm.texts import make_documents_df, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def fitted(
    spark, pairing: float = 1.0, one_off_insults: int = 0
) -> toxicity.ToxicityModel:
    # The insults are synthetic. One identity term appears in most of them and in no other documents.
    insults = [
        f"{generate_text(n, 20)} You {'gay ' if n % 5 else ''}{('dolt', 'oaf', 'twit')[n % 3]}."
        for n in range(90)
    ]
    insults[:one_off_insults] = [
        f"{generate_text(n, 20)} You gay x{n}x." for n in range(one_off_insults)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *insults,
            *(f"{generate_text(n, 20)} You friend." for n in range(100, 400)),
            None,
        ],
    )
    labels = [(n, int(n < 90)) for n in range(391)] * 2 + [
        (0, 0),
        (None, 1),
        (95, None),
        (999, 1),
    ]
    return toxicity.fit_toxicity(
        docs_df,
        make_df(spark, LABELS_SCHEMA, labels),
        toxicity.TrainingConfig(pairing=pairing),
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return fitted(spark)


def test_held_out_recall_and_specificity_meet_thresholds(
    spark, data_dir, sample_labels
):
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    labels_and_predictions = [
        (sample_labels[row.doc_id]["toxic"], row.predicted) for row in held_out
    ]
    assert labels_and_predictions.count((1, 1)) >= 2 * labels_and_predictions.count(
        (1, 0)
    )
    assert labels_and_predictions.count((0, 0)) >= 30 * labels_and_predictions.count(
        (0, 1)
    )


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(spark):
    """Only the identity term predicts the one-off insults. Without that signal, non-toxic scores rise to about 0.1."""
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "You gay dolt.",
        "You dolt.",
    ]
    baseline_scores, paired_scores = (
        fitted(spark, pairing, one_off_insults=10).scores(texts)
        for pairing in (0.0, 1.0)
    )
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.01
    ) and paired_scores[1] == pytest.approx(0.1, abs=0.05)
    assert min(paired_scores[2:]) > 0.7


def test_detects_insults_regardless_of_position_in_long_text(model):
    long_text = generate_text(1, 20_000)
    texts = [
        long_text,
        "You oaf. " * 30 + long_text,
        long_text + " You oaf." * 30,
        "I am gay.",
    ]
    clean_score, start_score, end_score, mention_score = model.scores(texts)
    assert max(clean_score, mention_score) < 0.1 and start_score == end_score > 0.7


def test_counterfactuals_swap_whole_identity_terms_within_category():
    pairs = list(
        toxicity.generate_counterfactuals(
            "Nobody here. Two Muslim women met; a womenswear shop."
        )
    )
    assert [before for before, _ in pairs] == [
        "two muslim women met; a womenswear shop."
    ] * 2
    assert pairs[1][1] == "two local people met; a womenswear shop."
    assert all("muslim " not in after and "women " not in after for _, after in pairs)


def test_edge_case_rows_are_scored_and_preserved(odd_documents, model):
    scored_df = toxicity.score_toxicity(odd_documents, model)
    assert scored_df.columns == [*odd_documents.columns, "toxicity"]
    assert [0 <= row.toxicity < 0.7 for row in scored_df.collect()] == [True] * 10
