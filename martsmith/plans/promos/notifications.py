"""Streaming jobs that notify restaurant subscribers of active campaigns."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.functions.times import to_utc_time
from martsmith.operators.columns import with_columns
from martsmith.operators.latest import first_per_key
from martsmith.operators.merge import upsert_earliest
from martsmith.operators.skew import fan_out_join, lookup_join
from martsmith.plans.promos.campaigns import (
    CAMPAIGN_FORMAT,
    CAMPAIGN_FIELDS,
    Clock,
    filter_active_campaigns,
)
from martsmith.sources.database import Database
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.formats import load_or_quarantine, to_messages
from martsmith.streaming.runner import MicroBatch, StreamOptions, run_stream
from martsmith.streaming.topics import MessageSource, Topic

FEEDBACK_TABLE = "promos/subscribers_feedback"
SENT_NOTIFICATIONS_TABLE = "promos/notices_sent"

NOTIFICATION_FIELDS = (*CAMPAIGN_FIELDS, "client_id", "trigger_datetime_created")
FEEDBACK_COLUMNS = ("msg_offset", "subscription_id", *NOTIFICATION_FIELDS, "feedback")


class FeedbackStore(Protocol):
    def store(self, notifications: DataFrame, batch: MicroBatch) -> DataFrame:
        """Idempotently write a micro-batch's notifications and return the rows stored for that batch."""


class WarehouseFeedback:
    """Feedback store backed by `FEEDBACK_TABLE` in the stream's warehouse."""

    def store(self, notifications: DataFrame, batch: MicroBatch) -> DataFrame:
        table = batch.warehouse.table(FEEDBACK_TABLE)
        if batch.is_in(table):
            return _filter_to_batch(table.read(), batch)
        return table.read([table.append(notifications, batch.receipt)])


@dataclass(frozen=True)
class DatabaseFeedback:
    """Feedback store backed by a relational database, where another service can populate ``feedback``."""

    database: Database
    table: str

    def store(self, notifications: DataFrame, batch: MicroBatch) -> DataFrame:
        keys = ["subscription_id", "msg_offset"]
        self.database.append_absent(
            notifications, self.table, keys, among=_build_offset_predicate(batch)
        )
        return _filter_to_batch(
            self.database.read(
                batch.warehouse.spark, self.table, split_by="subscription_id"
            ),
            batch,
        )


def notify_subscribers(
    source: MessageSource,
    subscribers: DataFrame,
    output_topic: Topic,
    warehouse: Warehouse,
    feedback_store: FeedbackStore = WarehouseFeedback(),
    clock: Clock = Clock.ARRIVAL,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Store and then publish one notification per subscription for each active campaign message.

    Messages published to ``output_topic`` are read back from the feedback table, so the two stay consistent
    even if the subscribers change while the stream is stopped.
    """
    subscriptions = subscribers.selectExpr(
        "id AS subscription_id", "client_id", "restaurant_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        def store_and_publish(campaigns: DataFrame) -> None:
            notifications = fan_out_join(
                filter_active_campaigns(campaigns), subscriptions, ["restaurant_id"]
            )
            stored = feedback_store.store(
                with_columns(notifications, feedback="cast(NULL AS string)").select(
                    *FEEDBACK_COLUMNS
                ),
                batch,
            )
            timestamped = with_columns(
                stored,
                received_at=to_utc_time("timestamp_seconds(trigger_datetime_created)"),
            )
            output_topic.publish(
                to_messages(
                    timestamped,
                    "client_id",
                    f"struct({', '.join(NOTIFICATION_FIELDS)})",
                ),
                batch.label,
            )

        load_or_quarantine(
            batch,
            CAMPAIGN_FORMAT.read(batch.rows),
            f"{FEEDBACK_TABLE}_quarantine",
            store_and_publish,
        )

    return run_stream(
        clock.stamp(source.stream(warehouse.spark, options)),
        process_batch,
        warehouse,
        FEEDBACK_TABLE,
        options,
    )


def notify_once(
    source: MessageSource,
    subscribers: DataFrame,
    warehouse: Warehouse,
    clock: Clock = Clock.ARRIVAL,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the earliest notification per campaign and client into `SENT_NOTIFICATIONS_TABLE`, ignoring resends."""
    distinct_subscribers = subscribers.select("restaurant_id", "client_id").distinct()
    notification_columns = ("restaurant_id", "msg_offset", "trigger_datetime_created")

    def process_batch(batch: MicroBatch) -> None:
        def upsert_notifications(campaigns: DataFrame) -> None:
            # Deduplicate before the fan-out join multiplies each row by its subscriber count.
            active_campaigns = filter_active_campaigns(campaigns).select(
                "adv_campaign_id", *notification_columns
            )
            deduplicated = first_per_key(
                active_campaigns, ["adv_campaign_id", "restaurant_id"], ["msg_offset"]
            )
            notifications = fan_out_join(
                deduplicated, distinct_subscribers, ["restaurant_id"]
            ).select("adv_campaign_id", "client_id", *notification_columns)
            upsert_earliest(
                batch.warehouse.table(SENT_NOTIFICATIONS_TABLE),
                notifications,
                ["adv_campaign_id", "client_id"],
                "msg_offset",
            )

        load_or_quarantine(
            batch,
            CAMPAIGN_FORMAT.read(batch.rows),
            f"{SENT_NOTIFICATIONS_TABLE}_quarantine",
            upsert_notifications,
        )

    return run_stream(
        clock.stamp(source.stream(warehouse.spark, options)),
        process_batch,
        warehouse,
        SENT_NOTIFICATIONS_TABLE,
        options,
    )


def _build_offset_predicate(batch: MicroBatch) -> str:
    min_offset, max_offset = batch.rows.selectExpr(
        "min(msg_offset)", "max(msg_offset)"
    ).first()
    return (
        "false"
        if min_offset is None
        else f"msg_offset >= {min_offset} AND msg_offset <= {max_offset}"
    )


def _filter_to_batch(stored: DataFrame, batch: MicroBatch) -> DataFrame:
    return lookup_join(
        stored.where(_build_offset_predicate(batch)),
        batch.rows.select("msg_offset"),
        ["msg_offset"],
        "left_semi",
    )
