"""Binary classification on features defined as named SQL expressions, trained with MLlib."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.columns import with_columns
from martsmith.sources.scratch import materialize

HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on ``features``: non-null numeric values, and strings treated as categorical.

    Categories are hashed, so no vocabulary is collected and unseen categories have no effect.
    Unless the training data contains both classes, ``fitted`` is None and every row is scored with ``base_rate``.
    """

    features: Mapping[str, str]
    fitted: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        features: Mapping[str, str],
        max_iterations: int = 100,
        tolerance: float = 1e-4,
    ) -> LogisticModel:
        """Fit a model to a 0/1 ``label``. Warns if the loss hasn't converged to ``tolerance`` by the last iteration."""
        train_df = materialize(
            _hash_features(df, features).selectExpr("_features", f"{label} AS label"),
            "examples",
        )
        positive_count, total_count = train_df.selectExpr(
            "count_if(label = 1)", "count(*)"
        ).first()
        base_rate = (positive_count + 1) / (total_count + 2)
        if positive_count in (0, total_count):
            return cls(features, None, base_rate)
        # This L2 penalty is a standard normal prior on each weight: rare categories shrink toward 0, while
        # frequent ones are barely affected.
        estimator = LogisticRegression(
            featuresCol="_features",
            probabilityCol="_probabilities",
            regParam=1 / total_count,
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        )
        model = estimator.fit(train_df)
        warn_unless_converged(
            "logistic regression", model.summary.totalIterations, max_iterations
        )
        return cls(features, model, base_rate)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        if self.fitted is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        scored_df = self.fitted.transform(_hash_features(df, self.features))
        return scored_df.select(
            *df.columns, vector_to_array(F.col("_probabilities"))[1].alias(output_col)
        )


def warn_unless_converged(algorithm: str, iterations: int, max_iterations: int) -> None:
    """Warn if training stopped at the iteration limit instead of converging."""
    if iterations >= max_iterations:
        warnings.warn(
            f"{algorithm} didn't converge in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=3,
        )


def _hash_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    feature_exprs = {
        f"_feature_{name}": expression for name, expression in features.items()
    }
    hasher = FeatureHasher(
        inputCols=list(feature_exprs),
        outputCol="_features",
        numFeatures=HASHED_FEATURES,
    )
    return hasher.transform(with_columns(df, **feature_exprs))
