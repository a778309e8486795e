"""Projections of the nested event table, and nearest-city assignment for events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.sphere import haversine_km, is_valid_coordinate
from martsmith.operators.skew import lookup_join
from martsmith.operators.spatial import NearestPlaceFinder
from martsmith.sources.scratch import materialize

EVENT_TYPES = ("message", "reaction", "subscription")


class Cities:
    """City lookup table. A city's zone is its Voronoi cell: all points closer to it than to any other city."""

    def __init__(self, cities: DataFrame):
        self._cities = cities
        self._nearest = NearestPlaceFinder(cities.selectExpr("id", "lat", "lng AS lon"))

    def with_zone(self, points: DataFrame) -> DataFrame:
        """Add ``zone_id`` from ``lat`` and ``lon``, unless already present (see `materialize_events_with_zone`)."""
        return (
            points
            if "zone_id" in points.columns
            else self._nearest.assign(points, "zone_id")
        )

    def with_details(self, df: DataFrame) -> DataFrame:
        """Look up ``city``, ``timezone``, ``city_lat`` and ``city_lon`` by ``zone_id``.

        Plans apply this join last, so that shuffles carry the id rather than the names.
        """
        details = self._cities.selectExpr(
            "id AS zone_id", "city", "timezone", "lat AS city_lat", "lng AS city_lon"
        )
        return lookup_join(df, details, ["zone_id"], "left")


def materialize_events_with_zone(
    events: DataFrame, cities: Cities, fields: Sequence[str]
) -> DataFrame:
    """Prune the event struct to ``fields``, add ``zone_id``, and materialize the result for reuse across plans."""
    projected = events.selectExpr(
        "event_type", "date", "lat", "lon", *(f"event.{field}" for field in fields)
    )
    zoned_events = (
        cities.with_zone(projected).withColumn("event", F.struct(*fields)).drop(*fields)
    )
    return materialize(zoned_events, "placed-events")


def get_position_columns(events: DataFrame) -> list[str]:
    """Return the names of the position columns present in ``events``."""
    return [name for name in ("lat", "lon", "zone_id") if name in events.columns]


def get_geotagged_messages(events: DataFrame) -> DataFrame:
    """Return messages that have a sender (``user_id``) and valid coordinates."""
    messages = events.where(
        f"event_type = 'message' AND event.message_from IS NOT NULL AND {is_valid_coordinate()}"
    )
    return messages.selectExpr(
        "event.message_from AS user_id",
        "date",
        "event.message_ts",
        "event.datetime",
        *get_position_columns(events),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the nested event fields into top-level columns."""
    return events.select("event_type", "date", "lat", "lon", "event.*")


def with_nearest_city(events: DataFrame, cities: Cities) -> DataFrame:
    """Return every event with its nearest city and the distance to it, both null for events without a position."""
    points = events.selectExpr(
        "event_type",
        "date",
        "event.message_id",
        "event.message_from AS user_id",
        "lat",
        "lon",
    )
    distance_expr = haversine_km("lat", "lon", "city_lat", "city_lon")
    enriched = cities.with_details(cities.with_zone(points))
    return enriched.selectExpr(
        *points.columns,
        "zone_id",
        "city",
        "timezone",
        f"{distance_expr} AS distance_km",
    )
