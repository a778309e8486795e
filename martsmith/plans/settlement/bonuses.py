"""Per-user account summaries for the bonus programme."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.operators.json_fields import with_parsed_json
from martsmith.sizing import ensure_min_parallelism

EVENT_FIELDS = """user_id string, balance decimal(14,2), rank_id int,
    product_payments array<struct<bonus_payment: decimal(14,2), bonus_grant: decimal(14,2)>>"""


def build_bonus_accounts(events: DataFrame) -> DataFrame:
    """Return each user's latest balance and rank, transaction count, and total bonuses granted and spent."""
    account_events = events.where(
        "event_type IN ('bonus_transaction', 'user_balance', 'user_rank')"
    )
    parsed = with_parsed_json(
        ensure_min_parallelism(account_events), "event_value", EVENT_FIELDS, "event"
    )
    exploded = (
        parsed.select("id", "event_type", "event.*")
        .where("user_id IS NOT NULL")
        .selectExpr(
            "*",
            "posexplode_outer(if(event_type = 'bonus_transaction', product_payments, NULL)) AS (position, line)",
        )
    )
    return aggregate_by(
        exploded,
        ["user_id"],
        balance="max_by(balance, id) FILTER (WHERE event_type = 'user_balance' AND balance IS NOT NULL)",
        rank_id="max_by(rank_id, id) FILTER (WHERE event_type = 'user_rank' AND rank_id IS NOT NULL)",
        transactions="count_if(event_type = 'bonus_transaction' AND coalesce(position, 0) = 0)",
        bonus_granted="cast(coalesce(sum(line.bonus_grant), 0) AS decimal(18,2))",
        bonus_spent="cast(coalesce(sum(line.bonus_payment), 0) AS decimal(18,2))",
    )
