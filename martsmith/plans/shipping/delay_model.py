"""Predicts at booking time whether a shipment will miss its planned arrival."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from martsmith.functions.times import seconds_between, timestamp_literal
from martsmith.operators.columns import aggregate_by
from martsmith.operators.learning import LogisticModel
from martsmith.plans.shipping.dictionaries import TRANSFER_DESCRIPTION
from martsmith.plans.shipping.shipments import RECEIVED_STATES
from martsmith.sources.scratch import materialize

BOOKING_COLUMNS = (
    "state_datetime",
    "shipping_plan_datetime",
    "shipping_country",
    "base_country",
    "namecategory",
)

_PLANNED_WEEKS = f"cast({seconds_between('state_datetime', 'shipping_plan_datetime')} AS double) / {7 * 24 * 3600}"

# All features are available at booking time.
FEATURES = {
    "destination": "shipping_country",
    "origin": "base_country",
    "category": "namecategory",
    "transfer_type": "transfer.transfer_type",
    "transfer_model": "transfer.transfer_model",
    "planned_time": f"ln(greatest(coalesce({_PLANNED_WEEKS}, 1), 0.01))",
}


def predict_delays(log: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on shipments booked before ``train_cutoff`` and predict ``delay_probability`` for the rest.

    ``is_delay`` holds the actual outcome, where known.
    """
    bookings = materialize(_build_labeled_bookings(log), "bookings")
    train_filter = f"state_datetime < {timestamp_literal(datetime.combine(train_cutoff, time.min))}"
    model = LogisticModel.fit(
        bookings.where(f"{train_filter} AND is_delay IS NOT NULL"), "is_delay", FEATURES
    )
    predictions = model.with_probability(
        bookings.where(f"NOT {train_filter}"), "delay_probability"
    )
    return predictions.select("shippingid", "is_delay", "delay_probability")


def _build_labeled_bookings(log: DataFrame) -> DataFrame:
    """Return each shipment's first booking, labeled by whether it missed that booking's planned arrival."""
    milestones = log.dropna(subset=["shippingid", "state_datetime"]).where(
        f"state IN {('booked', *RECEIVED_STATES)}"
    )
    booking_fields = ", ".join([*BOOKING_COLUMNS, TRANSFER_DESCRIPTION.column])
    shipments = aggregate_by(
        milestones,
        ["shippingid"],
        booking=f"min_by(struct({booking_fields}), struct(state_datetime, id)) FILTER (WHERE state = 'booked')",
        ended_at="max(state_datetime) FILTER (WHERE state != 'booked')",
    )
    labeled_df = shipments.where("booking IS NOT NULL").selectExpr(
        "shippingid",
        "booking.*",
        "cast(ended_at > booking.shipping_plan_datetime AS int) AS is_delay",
    )
    return TRANSFER_DESCRIPTION.parse(labeled_df)
