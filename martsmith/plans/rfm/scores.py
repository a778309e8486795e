"""Customer RFM scores (1 to 5) and spend ranking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import EPOCH, seconds_between, timestamp_literal
from martsmith.operators.audit import (
    count_duplicate_keys,
    count_violations,
    enforce_constraints,
)
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.ranking import compute_quantile_scores
from martsmith.plans.rfm.orders import CLOSED, STATUS_NAMES
from martsmith.sources.scratch import materialize

# Orders before this time are excluded from scoring.
SCORING_START_TIME = datetime(2021, 1, 1)

METRICS = {
    "recency": seconds_between(timestamp_literal(EPOCH), "last_order_ts"),
    "frequency": "order_count",
    "monetary": "total_cost",
}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def aggregate_customer_totals(
    orders: DataFrame, since: datetime = SCORING_START_TIME, **extra_aggregates: str
) -> DataFrame:
    """Return each customer's last order time, order count and total cost."""
    return aggregate_by(
        orders.where(f"order_ts >= {timestamp_literal(since)}"),
        ["user_id"],
        last_order_ts="max(order_ts)",
        order_count="count(*)",
        total_cost="sum(cost)",
        **extra_aggregates,
    )


def scores_by_status(
    orders: DataFrame,
    since: datetime = SCORING_START_TIME,
    group_size: int | None = None,
) -> DataFrame:
    """Compute quintile scores from orders of any ``status``.

    Customers are sorted first by the alphabetically last status name among their orders (nulls last),
    and then by the metric.
    """
    sorted_statuses = sorted(STATUS_NAMES.values())
    status_rank_cases = " ".join(
        f"WHEN {code} THEN {sorted_statuses.index(name)}"
        for code, name in STATUS_NAMES.items()
    )
    customers = aggregate_customer_totals(
        orders,
        since,
        label=f"coalesce(max(CASE status {status_rank_cases} END), {len(sorted_statuses)})",
    )
    scored = compute_quantile_scores(
        customers, "user_id", METRICS, first_by=["label"], group_size=group_size
    )
    return scored.select("user_id", *METRICS)


def compute_closed_order_scores(
    orders: DataFrame,
    since: datetime = SCORING_START_TIME,
    group_size: int | None = None,
) -> DataFrame:
    """Compute customer totals and quintile scores from closed orders. Ties are broken by ``user_id``."""
    customers = aggregate_customer_totals(orders.where(f"status = {CLOSED}"), since)
    return compute_quantile_scores(customers, "user_id", METRICS, group_size=group_size)


def compute_approximate_scores(
    orders: DataFrame, since: datetime = SCORING_START_TIME
) -> DataFrame:
    """Compute totals and approximate quintile scores from closed orders, without a sort. Ties get the same score."""
    customers = materialize(
        aggregate_customer_totals(orders.where(f"status = {CLOSED}"), since),
        "customers",
    )
    metric_exprs = {
        name: f"cast({metric} AS double)" for name, metric in METRICS.items()
    }
    quintile_exprs = {
        name: f"percentile_approx({expr}, array(0.2, 0.4, 0.6, 0.8), {QUANTILE_ACCURACY})"
        for name, expr in metric_exprs.items()
    }
    thresholds = aggregate_by(customers, [], **quintile_exprs).first()

    def build_score_expr(name: str) -> str:
        indicator_exprs = (
            f"int({metric_exprs[name]} > {threshold!r}D)"
            for threshold in thresholds[name] or ()
        )
        return f"cast({' + '.join(['1', *indicator_exprs])} AS smallint)"

    return with_columns(customers, **{name: build_score_expr(name) for name in METRICS})


def rank_customers_by_spend(orders: DataFrame) -> DataFrame:
    """Rank all customers by descending total cost, with the running total and cumulative share of revenue."""
    customers = orders.groupBy("user_id").agg(F.sum("cost").alias("total_cost"))
    ranking = OrderedGroups.few(
        with_columns(customers, descending="0 - total_cost"),
        [],
        ["descending", "user_id"],
    )
    ranked = ranking.with_sums(
        {"spend_rank": "1", "running_cost": "total_cost"},
        total={"revenue": "total_cost"},
    )
    share_expr = "try_divide(cast(running_cost AS double), cast(revenue AS double))"
    return ranked.rows.selectExpr(
        "user_id",
        "total_cost",
        "spend_rank",
        "running_cost",
        f"{share_expr} AS running_share",
    )


def validate_segments(segments: DataFrame) -> None:
    """Raise unless ``user_id`` is unique and all three scores are between 1 and 5."""
    range_rules = {
        f"{name} outside 1 to 5": f"({name} BETWEEN 1 AND 5) IS NOT TRUE"
        for name in METRICS
    }
    enforce_constraints(
        [
            count_duplicate_keys("repeated user_id", segments, ["user_id"]),
            count_violations(segments, range_rules),
        ]
    )
