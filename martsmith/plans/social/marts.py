"""Publish the three daily marts and aggregate them into a per-city report."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.parallel import run_concurrently
from martsmith.plans.social.events import Cities, materialize_events_with_zone
from martsmith.plans.social.friends import build_friend_recommendations
from martsmith.plans.social.travel import build_user_mart
from martsmith.plans.social.zones import build_zone_mart
from martsmith.sources.warehouse import Warehouse

# Nested fields read by at least one mart. Message text is not needed.
EVENT_FIELDS = (
    "message_from",
    "message_to",
    "message_ts",
    "datetime",
    "user",
    "subscription_channel",
)

# Maps each monthly metric in the zone mart to the report column that holds its per-city total.
REPORT_TOTAL_COLUMNS = {
    "month_message": "messages",
    "month_reaction": "reactions",
    "month_subscription": "subscriptions",
    "month_user": "registrations",
}


def publish_marts(
    events: DataFrame, cities: Cities, warehouse: Warehouse, run_date: date
) -> dict[str, DataFrame]:
    """Publish the ``users``, ``zones`` and ``friends`` marts for the run date, and return them keyed by name.

    Events are read and assigned to cities once, so all three marts are also built from the same snapshot.
    """
    zoned_events = materialize_events_with_zone(events, cities, EVENT_FIELDS)
    build_friend_mart = partial(
        build_friend_recommendations, processed_at=datetime.combine(run_date, time.min)
    )
    builders = {
        "users": build_user_mart,
        "zones": build_zone_mart,
        "friends": build_friend_mart,
    }

    def publish(name: str) -> DataFrame:
        return warehouse.publish(
            f"social/{name}", run_date, builders[name](zoned_events, cities)
        )

    return dict(
        zip(
            builders,
            run_concurrently(
                warehouse.spark, *(partial(publish, name) for name in builders)
            ),
        )
    )


def build_city_report(cities: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return activity, user and recommendation counts per city.

    The user mart identifies cities by name, so cities with the same name share their user counts.
    """
    monthly = aggregate_by(
        marts["zones"],
        ["zone_id", "month"],
        **{metric: f"max({metric})" for metric in REPORT_TOTAL_COLUMNS},
    )
    activity = aggregate_by(
        monthly,
        ["zone_id"],
        **{total: f"sum({metric})" for metric, total in REPORT_TOTAL_COLUMNS.items()},
    )
    user_cities = marts["users"].selectExpr(
        "stack(2, act_city, false, home_city, true) AS (city, is_home)"
    )
    users = aggregate_by(
        user_cities,
        ["city"],
        current_users="count_if(NOT is_home)",
        home_users="count_if(is_home)",
    )
    suggestions = aggregate_by(marts["friends"], ["zone_id"], suggestions="count(*)")

    city_dim = cities.selectExpr("id AS zone_id", "city", "timezone")
    report = (
        city_dim.join(activity, "zone_id", "left")
        .join(users, "city", "left")
        .join(suggestions, "zone_id", "left")
    )
    metric_cols = [
        *REPORT_TOTAL_COLUMNS.values(),
        "current_users",
        "home_users",
        "suggestions",
    ]
    return report.select(*city_dim.columns, *metric_cols).fillna(0, metric_cols)
