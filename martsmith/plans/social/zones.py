"""Exact and approximate activity metrics per zone and period."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from martsmith.functions.sphere import is_valid_coordinate
from martsmith.functions.times import month_start, week_start
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.latest import first_per_key
from martsmith.plans.social.events import (
    EVENT_TYPES,
    Cities,
    get_geotagged_messages,
    get_position_columns,
)

# A sketch with 2**14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

ZONE_WEEK_KEYS = ["month", "week", "zone_id"]


def build_zone_mart(
    events: DataFrame, cities: Cities, no_registrations: int | None = None
) -> DataFrame:
    """Count messages, reactions, subscriptions and registrations per zone, by week and by month.

    A week that spans two months has a row in each, with the same weekly metrics. A user's first message counts as
    their registration. If a (month, week, zone) row has no registrations, both registration metrics are set to
    ``no_registrations``.
    """
    zoned_events = cities.with_zone(
        events.where(is_valid_coordinate()).select(
            "event_type", "date", *get_position_columns(events)
        )
    )
    messages = cities.with_zone(get_geotagged_messages(events)).select(
        "user_id", "date", "message_ts", "zone_id"
    )
    first_messages = first_per_key(
        messages, ["user_id"], ["date", "message_ts", "zone_id"]
    )

    count_exprs = {
        event_type: f"count_if(event_type = '{event_type}')"
        for event_type in EVENT_TYPES
    }
    activity = aggregate_by(_with_periods(zoned_events), ZONE_WEEK_KEYS, **count_exprs)
    registrations = aggregate_by(
        _with_periods(first_messages), ZONE_WEEK_KEYS, registrations="count(*)"
    )

    # These windows run over pre-aggregated data: one row per (month, week, zone).
    metric_exprs = []
    for period in ("week", "month"):
        window = f"OVER (PARTITION BY zone_id, {period})"
        metric_exprs += [
            f"sum({event_type}) {window} AS {period}_{event_type}"
            for event_type in EVENT_TYPES
        ]
        fill_value = "NULL" if no_registrations is None else no_registrations
        metric_exprs.append(
            f"if(registrations IS NULL, {fill_value}, sum(registrations) {window}) AS {period}_user"
        )
    counts = activity.join(registrations, ZONE_WEEK_KEYS, "left").repartition("zone_id")
    return counts.selectExpr(*ZONE_WEEK_KEYS, *metric_exprs)


def estimate_zone_audience(events: DataFrame, cities: Cities) -> DataFrame:
    """Count events and estimate distinct users per zone, by week and by month.

    Each event updates one HyperLogLog sketch, keyed by (month, week, zone). Weekly and monthly estimates come from
    unions of those sketches, so only sketches are shuffled.
    """
    actor_expr = "coalesce(event.message_from, event.reaction_from, event.user)"
    user_events = events.where(
        f"{is_valid_coordinate()} AND {actor_expr} IS NOT NULL"
    ).selectExpr(f"{actor_expr} AS actor", "date", "lat", "lon")
    sketches = aggregate_by(
        _with_periods(cities.with_zone(user_events)),
        ZONE_WEEK_KEYS,
        events="count(*)",
        actors=f"hll_sketch_agg(actor, {HLL_LG_CONFIG_K})",
    )
    return aggregate_by(
        sketches.selectExpr(
            "*", "stack(2, 'week', week, 'month', month) AS (period_name, period_start)"
        ),
        ["period_name", "period_start", "zone_id"],
        event_count="sum(events)",
        active_users="hll_sketch_estimate(hll_union_agg(actors))",
    )


def find_heavy_senders(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find senders with at least ``min_share`` of a week's messages, using one frequent-items sketch per week.

    The estimation error is below 10% of ``min_share`` and the filter threshold is 75% of it, so every sender at or
    above ``min_share`` is included and every sender below half of it is excluded.
    """
    messages = events.where("event_type = 'message' AND event.message_from IS NOT NULL")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    weekly = aggregate_by(
        with_columns(messages, week=week_start("date")),
        ["week"],
        week_messages="count(*)",
        senders=f"approx_top_k(event.message_from, {top_k}, {max_items_tracked})",
    )
    senders = weekly.selectExpr(
        "week", "inline(senders) AS (user_id, estimated_messages)", "week_messages"
    )
    return senders.where(f"estimated_messages >= {0.75 * min_share!r}D * week_messages")


def _with_periods(df: DataFrame) -> DataFrame:
    return with_columns(df, month=month_start("date"), week=week_start("date"))
