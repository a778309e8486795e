"""The contact graph built from messages between users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.operators.graph import connected_components
from martsmith.operators.skew import with_group_aggregates
from martsmith.sources.scratch import materialize

USER_PAIR_KEYS = ["user_left", "user_right"]


def count_pair_messages(events: DataFrame) -> DataFrame:
    """Return one row per pair of users with an event between them, where ``user_left < user_right``.

    ``rightward`` and ``leftward`` count the events in each direction.
    """
    pair_events = events.where("event.message_from != event.message_to").selectExpr(
        "least(event.message_from, event.message_to) AS user_left",
        "greatest(event.message_from, event.message_to) AS user_right",
        "event.message_from < event.message_to AS from_left",
        "date",
    )
    return aggregate_by(
        pair_events,
        USER_PAIR_KEYS,
        rightward="count_if(from_left)",
        leftward="count_if(NOT from_left)",
        last_date="max(date)",
    )


def build_contact_edges(events: DataFrame) -> DataFrame:
    """Return an edge in each direction for every pair of contacts, with ``sent`` and ``received`` message counts."""
    stack_expr = "stack(2, user_left, user_right, rightward, leftward, user_right, user_left, leftward, rightward)"
    pairs = count_pair_messages(events.where("event_type = 'message'"))
    return pairs.selectExpr(
        f"{stack_expr} AS (user_id, contact_id, sent, received)", "last_date"
    )


def find_contact_components(events: DataFrame) -> DataFrame:
    """Assign each user with a two-way contact to a connected component of the two-way contact graph."""
    mutual_pairs = count_pair_messages(events.where("event_type = 'message'")).where(
        "rightward > 0 AND leftward > 0"
    )
    edges = materialize(
        mutual_pairs.selectExpr("user_left AS a", "user_right AS b"), "mutual-contacts"
    )
    components = connected_components(edges).selectExpr(
        "node AS user_id", "component AS circle_id"
    )
    degrees = aggregate_by(
        edges.selectExpr("explode(array(a, b)) AS user_id"),
        ["user_id"],
        mutual_contacts="count(*)",
    )
    members = with_group_aggregates(
        components, ["circle_id"], circle_size="count(*)"
    ).join(degrees, "user_id")
    return members.select("user_id", "circle_id", "circle_size", "mutual_contacts")
