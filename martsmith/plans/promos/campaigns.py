"""The campaign message format, and the time semantics used to determine whether a campaign is active."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame

from martsmith.functions.times import epoch_seconds, to_utc_time
from martsmith.operators.columns import with_columns
from martsmith.streaming.formats import MessageFormat

# Campaign message schema. Timestamps are Unix epoch seconds.
CAMPAIGN_FIELDS = {
    "restaurant_id": "string",
    "adv_campaign_id": "string",
    "adv_campaign_content": "string",
    "adv_campaign_owner": "string",
    "adv_campaign_owner_contact": "string",
    "adv_campaign_datetime_start": "bigint",
    "adv_campaign_datetime_end": "bigint",
    "datetime_created": "bigint",
}

CAMPAIGN_FORMAT = MessageFormat(
    schema=", ".join(
        f"{name} {data_type}" for name, data_type in CAMPAIGN_FIELDS.items()
    ),
    required={name: name for name in CAMPAIGN_FIELDS},
)


class Clock(Enum):
    """The reference time for a message: arrival time (reproducible on replay) or processing time (micro-batch start)."""

    ARRIVAL = "arrival"
    PROCESSING = "processing"

    def stamp(self, messages: DataFrame) -> DataFrame:
        """Set ``received_at`` on a stream. Spark checkpoints the batch timestamp, so a retried batch gets the same value."""
        return (
            messages
            if self is Clock.ARRIVAL
            else with_columns(messages, received_at=to_utc_time("current_timestamp()"))
        )


def filter_active_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the campaigns active when received, adding that time in epoch seconds as ``trigger_datetime_created``."""
    timestamped = with_columns(
        campaigns, trigger_datetime_created=epoch_seconds("received_at")
    )
    started = timestamped.where(
        "adv_campaign_datetime_start < trigger_datetime_created"
    )
    return started.where("trigger_datetime_created < adv_campaign_datetime_end")
