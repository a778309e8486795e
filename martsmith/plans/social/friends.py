"""Friend recommendations: nearby users who subscribe to the same channel and have never exchanged a message."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from martsmith.functions.times import to_local_time, parse_timestamp, timestamp_literal
from martsmith.operators.columns import aggregate_by
from martsmith.operators.latest import latest_per_key
from martsmith.operators.skew import lookup_join
from martsmith.operators.spatial import find_pairs_within_radius
from martsmith.plans.social.contacts import USER_PAIR_KEYS, count_pair_messages
from martsmith.plans.social.events import Cities, get_geotagged_messages
from martsmith.sizing import is_auto_broadcastable
from martsmith.sources.scratch import materialize, materialize_if_needed

DEFAULT_RADIUS_KM = 1.0


def get_latest_positions(events: DataFrame) -> DataFrame:
    """Return the position and ``datetime`` of each user's latest geotagged message."""
    messages = get_geotagged_messages(events).drop("date")
    return latest_per_key(
        messages, ["user_id"], ["message_ts", "lat", "lon", "datetime"]
    ).drop("message_ts")


def find_friend_candidates(
    events: DataFrame, positions: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Return candidate pairs with their ``distance_km`` and number of ``shared_channels``.

    Subscribers are joined on channel and spatial grid cell, so the cost of a popular channel scales with its
    number of nearby pairs rather than quadratically with its subscriber count.
    """
    # Unlike dropna, this predicate is pushed down to the scan, which then skips files with no subscriptions.
    subscription_events = events.where(
        "event.user IS NOT NULL AND event.subscription_channel IS NOT NULL"
    )
    subscriptions = subscription_events.selectExpr(
        "event.user AS user_id", "event.subscription_channel AS channel"
    ).distinct()
    subscribers = materialize(
        lookup_join(
            subscriptions, positions.select("user_id", "lat", "lon"), ["user_id"]
        ),
        "followers",
    )
    nearby_pairs = find_pairs_within_radius(
        subscribers, "user_id", radius_km, sharing=["channel"]
    )
    nearby_pairs = nearby_pairs.selectExpr(
        "left_id AS user_left", "right_id AS user_right", "distance_km"
    )
    pairs = aggregate_by(
        nearby_pairs,
        USER_PAIR_KEYS,
        distance_km="min(distance_km)",
        shared_channels="count(*)",
    )
    return pairs.join(count_pair_messages(events), USER_PAIR_KEYS, "left_anti")


def build_friend_recommendations(
    events: DataFrame,
    cities: Cities,
    processed_at: datetime,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return the recommended pairs, with the zone and local time of the left user's latest message."""
    enriched = cities.with_details(cities.with_zone(get_latest_positions(events)))
    local_time_expr = to_local_time(parse_timestamp("datetime"), "timezone")
    positions = materialize(
        enriched.selectExpr(
            "user_id",
            "lat",
            "lon",
            "zone_id",
            "city",
            f"{local_time_expr} AS local_time",
        ),
        "positions",
    )
    left_users = positions.selectExpr(
        "user_id AS user_left", "zone_id", "city", "local_time"
    )
    candidates = find_friend_candidates(events, positions, radius_km).select(
        *USER_PAIR_KEYS
    )
    if not is_auto_broadcastable(left_users):
        # Without a broadcast, the join first counts each user's pairs, which would recompute the candidate search.
        candidates = materialize_if_needed(candidates, "strangers")
    pairs = lookup_join(candidates, left_users, ["user_left"])
    return pairs.selectExpr(
        *USER_PAIR_KEYS,
        f"{timestamp_literal(processed_at)} AS processed_dttm",
        "zone_id",
        "city",
        "local_time",
    )
