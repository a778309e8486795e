import numpy as np
import pytest
from pyspark.sql import functions as F

from martsmith.llm.batches import blocks
from martsmith.llm.linear import SparseMatrix, fit_logistic, sigmoid
from martsmith.llm.sampling import bounded_sample
from tests.building import row_multiset


def test_blocks_cover_all_items_and_split_after_oversized_item():
    assert list(blocks(np.array([3, 3, 100, 0, 1]), 10)) == [slice(0, 3), slice(3, 5)]


def test_bounded_sample_fills_stratum_budget_regardless_of_duplicates_or_partitioning(
    spark,
):
    df = spark.range(9_000).selectExpr(
        "least(id, 6000) AS n", "if(id < 5, NULL, id < 3000) AS kind"
    )
    sample = bounded_sample(df, 2_000, F.lit(2), ["kind"]).collect()
    stratum_sizes = row_multiset([row[1:] for row in sample])
    assert stratum_sizes.pop((None,)) == 5 and all(
        900 < size <= 1_000 for size in stratum_sizes.values()
    )
    assert row_multiset(sample) == row_multiset(
        bounded_sample(df.distinct(), 2_000, F.lit(2), ["kind"])
    )


def test_fit_logistic_recovers_weights_from_soft_labels_and_respects_lower_bound():
    dense = np.random.default_rng(1).normal(size=(2_000, 3))
    true_weights = np.array([2.0, -1.0, 0.5])
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), *dense.shape)
    fit_args = (
        features,
        sigmoid(dense @ true_weights - 1),
        lambda weights: (0.0, 0 * weights),
    )
    weights, bias = fit_logistic(*fit_args)
    assert [*weights, bias] == pytest.approx([*true_weights, -1], abs=0.01)
    assert list(fit_logistic(*fit_args, lowest_weight=0.0)[0] > 0) == [
        True,
        False,
        True,
    ]
    with pytest.warns(RuntimeWarning, match="didn't converge"):
        fit_logistic(*fit_args, max_steps=1)
