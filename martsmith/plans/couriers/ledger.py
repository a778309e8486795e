"""Courier pay calculation and pre-payment reconciliation of deliveries against the order system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.plans.settlement.documents import get_current_documents

PROCESSING_FEE = Decimal("0.25")
TIP_PAYOUT_RATE = Decimal("0.95")

# Each month's earnings are paid on this day of the following month.
PAY_DAY = 10


@dataclass(frozen=True)
class Tier:
    """Pay tier for mean ratings under ``below``: a delivery earns ``share`` of its order total, but at least ``minimum``."""

    below: Decimal | None
    share: Decimal
    minimum: Decimal


# Pay tiers in ascending order of rating.
TIERS = (
    Tier(below=Decimal("4"), share=Decimal("0.05"), minimum=Decimal(100)),
    Tier(below=Decimal("4.5"), share=Decimal("0.07"), minimum=Decimal(150)),
    Tier(below=Decimal("4.9"), share=Decimal("0.08"), minimum=Decimal(175)),
    Tier(below=None, share=Decimal("0.10"), minimum=Decimal(200)),
)


def compute_monthly_pay(
    deliveries: DataFrame, couriers: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Aggregate each courier's deliveries, rating, earnings and tips by delivery month.

    The tier depends on the month's mean rating. To avoid joining that rating back to the deliveries, a single
    aggregation sums the earnings under every tier and then selects the one that applies.
    """
    earnings_cases = " ".join(
        f"WHEN {'true' if tier.below is None else f'sum(rate) < {tier.below} * count(rate)'} "
        f"THEN sum(greatest(order_sum * {tier.share}, {tier.minimum}))"
        for tier in tiers
    )
    dated_deliveries = with_columns(
        deliveries.where("delivery_ts IS NOT NULL"),
        settlement_year="year(delivery_ts)",
        settlement_month="month(delivery_ts)",
    )
    monthly_df = aggregate_by(
        dated_deliveries,
        ["courier_id", "settlement_year", "settlement_month"],
        orders_count="count(*)",
        orders_total_sum="cast(sum(order_sum) AS decimal(18,2))",
        rate_avg="cast(try_divide(cast(sum(rate) AS decimal(19,0)), count(rate)) AS decimal(14,2))",
        order_processing_fee=f"cast(sum(order_sum) * {PROCESSING_FEE} AS decimal(20,4))",
        courier_order_sum=f"cast(CASE WHEN count(rate) = 0 THEN NULL {earnings_cases} END AS decimal(20,4))",
        courier_tips_sum="cast(sum(tip_sum) AS decimal(18,2))",
    )
    reward_expr = f"cast(courier_order_sum + courier_tips_sum * {TIP_PAYOUT_RATE} AS decimal(20,4)) AS courier_reward_sum"
    enriched_df = monthly_df.join(
        couriers.select("courier_id", "courier_name"), "courier_id", "left"
    )
    return enriched_df.selectExpr(
        "courier_id", "courier_name", *monthly_df.columns[1:], reward_expr
    )


def summarize_payouts(ledger: DataFrame) -> DataFrame:
    """Return the totals due on each pay date, with counts of couriers missing a name or an amount."""
    month_cols = ["settlement_year", "settlement_month"]
    return aggregate_by(
        with_columns(
            ledger,
            pay_date=f"add_months(make_date({', '.join(month_cols)}, {PAY_DAY}), 1)",
        ),
        [*month_cols, "pay_date"],
        couriers="count(*)",
        unnamed_couriers="count_if(courier_name IS NULL)",
        unsettled_couriers="count_if(courier_reward_sum IS NULL)",
        deliveries="sum(orders_count)",
        tips_sum="sum(courier_tips_sum)",
        amount_due="sum(courier_reward_sum)",
    )


def find_discrepancies(deliveries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the orders that differ between the courier service and the order system, each with its first ``finding``."""
    delivery_totals = aggregate_by(
        deliveries,
        ["order_id"],
        deliveries="count(*)",
        delivered_sum="cast(sum(order_sum) AS decimal(18,2))",
    )
    orders = get_current_documents(
        documents, "orders", "final_status string, cost decimal(14,2)"
    ).selectExpr(
        "object_id AS order_id",
        "true AS documented",
        "final_status AS order_status",
        "cost AS order_cost",
    )
    finding_expr = """CASE
        WHEN documented IS NULL THEN 'unknown_order'
        WHEN deliveries IS NULL THEN if(order_status = 'CLOSED', 'not_delivered', NULL)
        WHEN NOT order_status <=> 'CLOSED' THEN 'not_closed'
        WHEN deliveries > 1 THEN 'delivered_twice'
        WHEN delivered_sum != order_cost THEN 'amount_differs' END"""
    comparison_df = delivery_totals.join(orders, "order_id", "full").selectExpr(
        "order_id",
        f"{finding_expr} AS finding",
        "order_status",
        "order_cost",
        "coalesce(deliveries, 0) AS deliveries",
        "delivered_sum",
    )
    return comparison_df.where("finding IS NOT NULL")
