"""User stays and trips, inferred from the cities that messages are sent from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martsmith.functions.times import to_local_time, month_start, parse_timestamp
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.ordered import OrderedGroups
from martsmith.plans.social.events import Cities, get_geotagged_messages

HOME_AFTER_DAYS = 27


def compute_stays(
    events: DataFrame, cities: Cities, open_until: date | None = None
) -> DataFrame:
    """Group each user's consecutive messages from the same zone into stays, numbered from 1.

    A stay lasts until the next begins. The final stay lasts until ``open_until`` if given, otherwise one day.
    """
    return _aggregate_stays(_order_messages_by_user(events, cities), open_until)


def build_user_mart(
    events: DataFrame,
    cities: Cities,
    home_after_days: int = HOME_AFTER_DAYS,
    open_until: date | None = None,
) -> DataFrame:
    """Return each sender's current city, home city, ordered travel history and latest local time.

    The home city is that of the latest stay longer than ``home_after_days``. The travel history is collected from
    stays rather than messages, so the intermediate array is no larger than the output array.
    """
    last_seen_expr = (
        f"max({parse_timestamp('datetime')}) FILTER (WHERE date_after IS NULL)"
    )
    stays = cities.with_details(
        _aggregate_stays(
            _order_messages_by_user(events, cities, "datetime"),
            open_until,
            last_seen=last_seen_expr,
        )
    )
    users = aggregate_by(
        stays,
        ["user_id"],
        travel_array="sort_array(collect_list(struct(stay_no, city))).city",
        home_stay=f"max(stay_no) FILTER (WHERE days_staying > {home_after_days})",
        local_time=f"max({to_local_time('last_seen', 'timezone')})",
    )
    return users.selectExpr(
        "user_id",
        "element_at(travel_array, -1) AS act_city",
        "element_at(travel_array, home_stay) AS home_city",
        "size(travel_array) AS travel_count",
        "travel_array",
        "local_time",
    )


def compute_travel_flows(events: DataFrame, cities: Cities) -> DataFrame:
    """Count trips and distinct travellers per month, origin and destination."""
    trips = (
        _order_messages_by_user(events, cities)
        .with_neighbours(previous={"from_zone_id": "zone_id"})
        .rows
    )
    trips = with_columns(
        trips.where("from_zone_id != zone_id"),
        month=month_start("date"),
        to_zone_id="zone_id",
    )
    group_keys = ["month", "from_zone_id", "to_zone_id"]
    return aggregate_by(
        trips, group_keys, trips="count(*)", travellers="count(DISTINCT user_id)"
    )


def _order_messages_by_user(
    events: DataFrame, cities: Cities, *tie_breakers: str
) -> OrderedGroups:
    order_cols = ["date", "message_ts", "zone_id", *tie_breakers]
    messages = cities.with_zone(get_geotagged_messages(events)).select(
        "user_id", *order_cols
    )
    return OrderedGroups.of(
        messages,
        ["user_id"],
        order_cols,
        copies="copies",
        counted_in=get_geotagged_messages(events),
    )


def _aggregate_stays(
    messages: OrderedGroups, open_until: date | None, **extra_aggs: str
) -> DataFrame:
    messages = messages.with_neighbours(
        previous={"zone_before": "zone_id"}, following={"date_after": "date"}
    )
    sessionized = messages.with_sums(
        running={"stay_no": "if(zone_before <=> zone_id, 0, 1)"}
    ).rows
    last_stay_days = f"datediff(DATE '{open_until}', min(date))" if open_until else "1"
    stays = aggregate_by(
        sessionized,
        ["user_id", "stay_no", "zone_id"],
        first_date="min(date)",
        last_date="max(date)",
        message_count="sum(copies)",
        days_staying=f"if(every(date_after IS NOT NULL), datediff(max(date_after), min(date)), {last_stay_days})",
        **extra_aggs,
    )
    return with_columns(stays, stay_no="cast(stay_no AS int)")
