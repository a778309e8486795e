"""Aggregates the log from one row per state to one row per shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.operators.merge import merge
from martsmith.plans.shipping.dictionaries import (
    AGREEMENT_DESCRIPTION,
    COUNTRY_COLUMNS,
    TRANSFER_DESCRIPTION,
)
from martsmith.sources.folds import MergeSpec
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.runner import MicroBatch, StreamOptions, run_stream

LIVE_STATUS_TABLE = "shipping/live_status"

# The log has both spellings.
RECEIVED_STATES = ("received", "recieved")

START_TIME_COLUMN = "shipping_start_fact_datetime"
END_TIME_COLUMN = "shipping_end_fact_datetime"

TERMS_COLUMNS = (
    "vendorid",
    "payment_amount",
    "shipping_plan_datetime",
    *COUNTRY_COLUMNS,
    TRANSFER_DESCRIPTION.column,
    "shipping_transfer_rate",
    AGREEMENT_DESCRIPTION.column,
)

# The reason a shipment can't be mapped to the dimension tables; null for valid shipments.
REJECT_REASON_EXPR = """CASE WHEN shipping_country IS NULL THEN 'no_country' WHEN transfer IS NULL THEN 'bad_transfer'
    WHEN agreement IS NULL THEN 'bad_agreement' END"""


def shipments(log: DataFrame, *columns: str) -> DataFrame:
    """Return each shipment's start and end times and the given ``columns`` from its latest row, in one aggregation.

    The latest row is chosen by ``state_datetime``, with id as the tiebreaker. Both are returned, the id as ``last_id``.
    """
    records = _to_shipment_records(log, *columns)
    return _build_shipment_aggregation(records)(records)


def build_shipments_with_terms(log: DataFrame) -> DataFrame:
    """Return shipments with their status, state and `TERMS_COLUMNS`, and the parsed ``transfer`` and ``agreement``."""
    return AGREEMENT_DESCRIPTION.parse(
        TRANSFER_DESCRIPTION.parse(shipments(log, "status", "state", *TERMS_COLUMNS))
    )


def start_status_stream(
    log: DataFrame, warehouse: Warehouse, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Merge a stream of log rows, which may arrive out of order, into `LIVE_STATUS_TABLE`."""

    def merge_batch(batch: MicroBatch) -> None:
        merge_spec = _build_shipment_aggregation(batch.rows)
        merge(
            batch.warehouse.table(LIVE_STATUS_TABLE), merge_spec(batch.rows), merge_spec
        )

    return run_stream(
        _to_shipment_records(log, "status", "state"),
        merge_batch,
        warehouse,
        LIVE_STATUS_TABLE,
        options,
    )


def _to_shipment_records(log: DataFrame, *columns: str) -> DataFrame:
    """Convert each log row with a shipment id to a partial shipment record."""
    return log.where("shippingid IS NOT NULL").selectExpr(
        "shippingid",
        "id AS last_id",
        *columns,
        "state_datetime",
        f"if(state = 'booked', state_datetime, NULL) AS {START_TIME_COLUMN}",
        f"if(state IN {RECEIVED_STATES}, state_datetime, NULL) AS {END_TIME_COLUMN}",
    )


def _build_shipment_aggregation(records: DataFrame) -> MergeSpec:
    """Build the merge spec for partial shipment records. The merge is order-independent and idempotent."""
    latest_spec = MergeSpec.latest(
        records.drop(START_TIME_COLUMN, END_TIME_COLUMN).columns,
        ["shippingid"],
        ["state_datetime", "last_id"],
    )
    return MergeSpec(
        latest_spec.keys,
        {
            **latest_spec.aggregates,
            **{
                column: f"max({column})"
                for column in (START_TIME_COLUMN, END_TIME_COLUMN)
            },
        },
    )
