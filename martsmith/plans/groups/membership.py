"""Membership analytics from the group log: member counts, invite chains and conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.times import seconds_between
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.graph import trace_to_roots
from martsmith.operators.latest import first_per_key
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.skew import lookup_join
from martsmith.plans.groups.vault import created_groups
from martsmith.sources.scratch import materialize

MEMBER_KEYS = ["group_id", "user_id"]


def daily_membership(group_log: DataFrame) -> DataFrame:
    """Count joins, departures and end-of-day members for each group and day with activity.

    Only events that change a user's membership state are counted. On tied timestamps, ``leave`` sorts last.
    """
    events = _filter_valid_events(group_log, "create", "add", "leave").selectExpr(
        *MEMBER_KEYS, "datetime", "event = 'leave' AS outside"
    )
    ordered_events = OrderedGroups.of(
        events, MEMBER_KEYS, ["datetime", "outside"], copies="copies"
    )
    transitions = with_columns(
        ordered_events.with_neighbours(previous={"was_outside": "outside"}).rows,
        day="cast(datetime AS date)",
        changes="outside != coalesce(was_outside, true)",
    )
    daily_counts = aggregate_by(
        transitions,
        ["group_id", "day"],
        joins="count_if(changes AND NOT outside)",
        departures="count_if(changes AND outside)",
    )
    # Each window partition has only one row per day, regardless of group size.
    return with_columns(
        daily_counts,
        members="sum(joins - departures) OVER (PARTITION BY group_id ORDER BY day)",
    )


def invite_chains(group_log: DataFrame) -> DataFrame:
    """Return each member with the root of their invite chain and their depth in it.

    A root is a user who was not invited by a member. Members of an invite cycle have no root.
    """
    join_events = _filter_valid_events(group_log, "create", "add").selectExpr(
        *MEMBER_KEYS, "datetime", "user_id_from AS invited_by"
    )
    members = materialize(
        first_per_key(join_events, MEMBER_KEYS, ["datetime", "invited_by"]).drop(
            "datetime"
        ),
        "members",
    )
    inviters = members.selectExpr(
        "group_id", "user_id AS invited_by", "user_id AS parent"
    )
    edges = lookup_join(members, inviters, ["group_id", "invited_by"], "left")
    chains = trace_to_roots(
        edges.withColumnRenamed("user_id", "node"), within=["group_id"]
    )
    return chains.selectExpr(
        "group_id",
        "node AS user_id",
        "invited_by",
        "root AS root_user_id",
        "cast(depth AS int) AS depth",
    )


def oldest_groups_conversion(
    group_log: DataFrame, events: DataFrame, num_groups: int = 10
) -> DataFrame:
    """Return the ratio of posting users to added users for the ``num_groups`` oldest groups, highest first."""
    oldest_groups = (
        created_groups(group_log)
        .dropna()
        .orderBy("registration_dt", "group_id")
        .limit(num_groups)
    )
    added_users = group_log.where("event = 'add'").selectExpr(
        *MEMBER_KEYS, "false AS writes"
    )
    activity = added_users.unionByName(
        _group_messages(events).selectExpr(*MEMBER_KEYS, "true AS writes")
    )
    counts = aggregate_by(
        activity.join(oldest_groups, "group_id").distinct(),
        ["group_id", "registration_dt"],
        cnt_added_users="count(user_id) FILTER (WHERE NOT writes)",
        cnt_users_in_group_with_messages="if(any(writes), count(user_id) FILTER (WHERE writes), NULL)",
    )
    conversion_expr = "cnt_users_in_group_with_messages / cnt_added_users"
    conversion_rates = with_columns(
        counts.where("cnt_added_users > 0"), group_conversion=conversion_expr
    )
    return conversion_rates.orderBy(F.desc("group_conversion"), "group_id").limit(
        num_groups
    )


def member_conversion(group_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return each group's join-to-post conversion rate and mean hours from joining to first message."""
    joiners = materialize(
        aggregate_by(
            _filter_valid_events(group_log, "add"),
            MEMBER_KEYS,
            joined_at="min(datetime)",
        ),
        "joiners",
    )
    messages_after_joining = lookup_join(
        _group_messages(events), joiners, MEMBER_KEYS
    ).where("message_ts >= joined_at")
    converted_users = aggregate_by(
        messages_after_joining,
        MEMBER_KEYS,
        seconds=seconds_between("min(joined_at)", "min(message_ts)"),
    )
    group_totals = aggregate_by(
        joiners.unionByName(converted_users, allowMissingColumns=True),
        ["group_id"],
        joiners="count(joined_at)",
        converted="count(seconds)",
        total_seconds="cast(sum(seconds) AS double)",
    )
    return group_totals.selectExpr(
        "group_id",
        "joiners",
        "converted",
        "converted / joiners AS conversion",
        "try_divide(total_seconds, converted) / 3600 AS mean_hours_to_write",
    )


def _filter_valid_events(group_log: DataFrame, *event_types: str) -> DataFrame:
    return group_log.where(F.col("event").isin(*event_types)).where(
        "group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL"
    )


def _group_messages(events: DataFrame) -> DataFrame:
    return events.where(
        "event_type = 'message' AND event.message_group IS NOT NULL"
    ).selectExpr(
        "event.message_group AS group_id",
        "event.message_from AS user_id",
        "event.message_ts",
    )
