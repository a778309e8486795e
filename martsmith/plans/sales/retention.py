"""Customer retention metrics: repeat orders within a week, and weekly cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import date_from_key, iso_week, week_start
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.skew import with_group_aggregates
from martsmith.sources.scratch import materialize_if_needed

RETENTION_MART = "sales/f_customer_retention"

# SQL expression for a fact row's ``period_id`` (its ISO week).
FACT_WEEK_EXPR = iso_week(date_from_key("date_id"))


def compute_weekly_retention(facts: DataFrame) -> DataFrame:
    """Compute new, returning and refunded customer counts and revenue per ISO week and item.

    Within a week and across all items, a customer with one order is new and one with more is returning;
    refunds count as orders. Facts are pre-aggregated to one row per week, customer and item, so plain
    counts can replace distinct counts.
    """
    purchases = aggregate_by(
        with_columns(facts, week=week_start(date_from_key("date_id"))),
        ["week", "customer_id", "item_id"],
        orders="count(*)",
        refunds="count_if(status = 'refunded')",
        amount="sum(payment_amount)",
    )
    purchases = with_group_aggregates(
        materialize_if_needed(purchases, "purchases"),
        ["week", "customer_id"],
        all_orders="sum(orders)",
        all_refunds="sum(refunds)",
    )
    new_filter, returning_filter, refunded_filter = (
        f"FILTER (WHERE customer_id IS NOT NULL AND {condition})"
        for condition in ("all_orders = 1", "all_orders > 1", "all_refunds > 0")
    )
    metric_exprs = {
        "new_customers_count": f"count(*) {new_filter}",
        "returning_customers_count": f"count(*) {returning_filter}",
        "refunded_customer_count": f"count(*) {refunded_filter}",
        "new_customers_revenue": f"cast(sum(amount) {new_filter} AS decimal(18,2))",
        "returning_customers_revenue": f"cast(sum(amount) {returning_filter} AS decimal(18,2))",
        "customers_refunded": "sum(refunds)",
    }
    weekly_metrics = aggregate_by(purchases, ["week", "item_id"], **metric_exprs)
    return weekly_metrics.selectExpr(
        "'weekly' AS period_name",
        f"{iso_week('week')} AS period_id",
        "item_id",
        *metric_exprs,
    )


def with_revision_status(mart: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Add a ``revision`` column marking each ``mart`` row as added, revised or unchanged since ``previous_mart``."""
    row_struct = f"struct({', '.join(mart.columns)})"
    join_condition = F.expr(
        "period_id = earlier.period_id AND item_id <=> earlier.item_id"
    )
    revision_expr = f"CASE WHEN earlier IS NULL THEN 'added' WHEN earlier <=> {row_struct} THEN 'unchanged' ELSE 'revised' END"
    joined = mart.join(
        previous_mart.selectExpr(f"{row_struct} AS earlier"), join_condition, "left"
    )
    return joined.selectExpr(*mart.columns, f"{revision_expr} AS revision")


def compute_cohort_retention(staged: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase week and compute weekly active customers, retention and revenue."""
    purchases = staged.where(
        "customer_id IS NOT NULL AND date_time IS NOT NULL AND status != 'refunded'"
    )
    weekly_activity = aggregate_by(
        with_columns(purchases, week=week_start("date_time")),
        ["customer_id", "week"],
        amount="sum(payment_amount)",
    )
    # Both windows have one row per week in each partition, so frequent buyers and large cohorts can't cause skew.
    weekly_activity = with_columns(
        weekly_activity, cohort_week="min(week) OVER (PARTITION BY customer_id)"
    )
    cohorts = aggregate_by(
        with_columns(
            weekly_activity,
            weeks_later="cast(datediff(week, cohort_week) DIV 7 AS int)",
        ),
        ["cohort_week", "weeks_later"],
        active_customers="count(*)",
        revenue="cast(coalesce(sum(amount), 0) AS decimal(18,2))",
    )
    cohorts = with_columns(
        cohorts, cohort_size="max(active_customers) OVER (PARTITION BY cohort_week)"
    )
    return cohorts.selectExpr(
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )
