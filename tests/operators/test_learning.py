import pytest

from martsmith.operators.learning import LogisticModel
from tests.building import make_df

EXAMPLES_SCHEMA = "way string, late int"


def fit_and_predict_probabilities(spark, examples) -> dict:
    model = LogisticModel.fit(
        make_df(spark, EXAMPLES_SCHEMA, examples), "late", {"way": "way"}
    )
    ship_modes_df = make_df(
        spark, "way string", [("barge",), ("air",), ("never seen",), (None,)]
    )
    return dict(model.with_probability(ship_modes_df, "probability").collect())


def test_unseen_and_null_categories_score_between_known_categories(spark):
    probabilities = fit_and_predict_probabilities(
        spark,
        [("barge", 1)] * 45 + [("barge", 0)] * 5 + [("air", 1)] * 5 + [("air", 0)] * 45,
    )
    assert (
        probabilities["air"]
        < 0.2
        < probabilities["never seen"]
        == probabilities[None]
        < 0.8
        < probabilities["barge"]
    )


def test_predicts_base_rate_for_empty_or_single_class_training_data(spark):
    assert set(fit_and_predict_probabilities(spark, []).values()) == {0.5}
    assert set(fit_and_predict_probabilities(spark, [("air", 0)] * 8).values()) == {0.1}


def test_fit_warns_when_not_converged(spark):
    training_df = make_df(spark, EXAMPLES_SCHEMA, [("barge", 1)] * 9 + [("air", 0)] * 9)
    with pytest.warns(RuntimeWarning, match="didn't converge"):
        LogisticModel.fit(training_df, "late", {"way": "way"}, max_iterations=1)
