"""Staging table for the order stream: the latest message per order, including its full payload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns
from martsmith.operators.json_fields import json_member
from martsmith.operators.latest import latest_per_key
from martsmith.operators.merge import upsert
from martsmith.plans.orders.messages import AMOUNT_TYPE
from martsmith.streaming.formats import MessageFormat, load_or_quarantine
from martsmith.streaming.runner import MicroBatch

STAGING_TABLE = "orders/stg_order_events"

ENVELOPE_FORMAT = MessageFormat(
    schema=f"""object_id bigint, object_type string, sent_dttm timestamp_ntz,
        payload struct<final_status: string, cost: {AMOUNT_TYPE}>""",
    required={
        "object_id": "object_id",
        "object_type": "object_type",
        "sent_dttm": "sent_dttm",
        "summary": "payload",
    },
)


def stage_batch(batch: MicroBatch) -> None:
    """Upsert messages with a valid envelope, regardless of payload contents, and quarantine the rest."""
    payload_expr = f"if(reason IS NULL, {json_member('msg_value', 'payload')}, NULL)"

    def upsert_messages(messages: DataFrame) -> None:
        updates = messages.select(
            "object_id",
            "object_type",
            "sent_dttm",
            "msg_offset",
            "payload",
            "summary.*",
        )
        keys, order_by = ["object_id"], ["msg_offset"]
        upsert(
            batch.warehouse.table(STAGING_TABLE),
            latest_per_key(updates, keys, order_by),
            keys,
            order_by,
        )

    load_or_quarantine(
        batch,
        with_columns(ENVELOPE_FORMAT.read(batch.rows), payload=payload_expr),
        "orders/quarantine/staging",
        upsert_messages,
    )
