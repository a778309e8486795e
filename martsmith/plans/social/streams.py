"""Tables maintained incrementally from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.sphere import is_valid_coordinate
from martsmith.functions.times import to_local_time, week_start
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import merge_additive, upsert
from martsmith.plans.social.events import EVENT_TYPES, Cities, get_geotagged_messages
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.runner import MicroBatch, StreamOptions, run_stream

ZONE_ACTIVITY = "social/zone_activity"
USER_LOCATIONS = "social/user_locations"


def stream_zone_activity(
    events: DataFrame,
    cities: Cities,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain weekly event counts per zone in `ZONE_ACTIVITY`.

    Each micro-batch's counts are added to the table, which is the only state, so late events are never dropped.
    """
    keys = ["week", "zone_id"]
    count_exprs = {
        f"{event_type}s": f"count_if(event_type = '{event_type}')"
        for event_type in EVENT_TYPES
    }
    valid_events = events.where(
        f"event_type IN {EVENT_TYPES} AND {is_valid_coordinate()}"
    ).drop("event")
    zoned_events = with_columns(
        cities.with_zone(valid_events), week=week_start("date")
    ).select(*keys, "event_type")

    def process_batch(batch: MicroBatch) -> None:
        table = batch.warehouse.table(ZONE_ACTIVITY)
        if not batch.is_in(table):
            merge_additive(
                table,
                aggregate_by(batch.rows, keys, **count_exprs),
                keys,
                batch.receipt,
            )

    return run_stream(zoned_events, process_batch, warehouse, ZONE_ACTIVITY, options)


def stream_user_locations(
    events: DataFrame,
    cities: Cities,
    warehouse: Warehouse,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert each sender's latest position, city and local time into `USER_LOCATIONS`."""
    order_cols = ["message_ts", "lat", "lon"]
    messages = (
        get_geotagged_messages(events)
        .where("message_ts IS NOT NULL")
        .select("user_id", *order_cols)
    )

    def process_batch(batch: MicroBatch) -> None:
        enriched = cities.with_details(
            cities.with_zone(latest_per_key(batch.rows, ["user_id"], order_cols))
        )
        locations = enriched.selectExpr(
            "user_id",
            *order_cols,
            "zone_id",
            "city",
            f"{to_local_time('message_ts', 'timezone')} AS local_time",
        )
        upsert(
            batch.warehouse.table(USER_LOCATIONS), locations, ["user_id"], order_cols
        )

    return run_stream(messages, process_batch, warehouse, USER_LOCATIONS, options)
