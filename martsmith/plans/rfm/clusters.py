"""Customer segmentation using k-means clustering instead of fixed quintiles."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns
from martsmith.operators.learning import warn_unless_converged
from martsmith.plans.rfm.scores import aggregate_customer_totals
from martsmith.sources.scratch import materialize

# Order count and total cost are long-tailed, so log-transform them before computing distances.
FEATURE_EXPRS = (
    "cast(recency_days AS double)",
    "ln(order_count)",
    "log1p(greatest(cast(total_cost AS double), 0))",
)


def cluster_customers(
    orders: DataFrame,
    as_of: date,
    num_clusters: int = 5,
    seed: int = 1,
    max_iterations: int = 100,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each customer's recency in days, order count, total cost and 1-based k-means ``cluster``.

    Clusters are numbered by ascending centroid spend, so the last one holds the top spenders. Training stops when
    every centroid moves less than ``tolerance`` standard deviations, and warns if it reaches ``max_iterations`` first.
    """
    recency_expr = (
        f"datediff(DATE '{as_of}', cast(last_order_ts AS date)) AS recency_days"
    )
    totals = aggregate_customer_totals(orders).selectExpr(
        "user_id", recency_expr, "order_count", "total_cost"
    )
    customers = materialize(totals, "customers")

    feature_stats = customers.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURE_EXPRS)
    ).first()
    standardized_exprs = [
        f"coalesce(({feature} - {mean!r}D) / {stddev!r}D, 0D)"
        for feature, (mean, stddev) in zip(FEATURE_EXPRS, feature_stats)
        if (stddev or 0) > 1e-12
    ]
    if not standardized_exprs:
        return with_columns(customers, cluster="1")
    features_df = with_columns(
        customers, features=f"array({', '.join(standardized_exprs)})"
    )

    model = KMeans(
        k=num_clusters, seed=seed, maxIter=max_iterations, tol=tolerance
    ).fit(features_df)
    warn_unless_converged("k-means", model.summary.numIter, max_iterations)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    ids_by_spend = ", ".join(
        str(cluster_id)
        for cluster_id in sorted(
            range(len(centroid_spend)), key=centroid_spend.__getitem__
        )
    )
    cluster_expr = (
        f"cast(array_position(array({ids_by_spend}), prediction) AS int) AS cluster"
    )
    return model.transform(features_df).selectExpr(*customers.columns, cluster_expr)
