"""Reports computed directly from the shipping log: data quality, vendor performance and durations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from martsmith.functions.times import month_start, whole_seconds_between
from martsmith.operators.audit import count_duplicate_keys, count_violations
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.ordered import OrderedGroups
from martsmith.plans.shipping.dictionaries import (
    AGREEMENT_DESCRIPTION,
    COUNTRY_COLUMNS,
    TRANSFER_DESCRIPTION,
)
from martsmith.plans.shipping.shipments import (
    REJECT_REASON_EXPR,
    END_TIME_COLUMN,
    RECEIVED_STATES,
    START_TIME_COLUMN,
    shipments,
    build_shipments_with_terms,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def count_constraint_violations(log: DataFrame) -> DataFrame:
    """Count the log's violations of seven constraints on the normalised tables."""
    keyed_df = log.where("shippingid IS NOT NULL")
    facts = keyed_df.select(
        "shippingid", "vendorid", "payment_amount", "shipping_plan_datetime"
    ).distinct()
    timestamp_counts = aggregate_by(
        keyed_df, ["shippingid", "state_datetime"], log_rows="count(*)"
    )
    latest_counts = aggregate_by(
        timestamp_counts, ["shippingid"], log_rows="max_by(log_rows, state_datetime)"
    )
    agreements = AGREEMENT_DESCRIPTION.spellings(log)
    terms = agreements.where("agreement IS NOT NULL").select("agreement.*").distinct()
    violation_counts = [
        count_violations(log, {"null_shippingid": "shippingid IS NULL"}),
        count_duplicate_keys("conflicting_facts", facts, ["shippingid"]),
        count_violations(latest_counts, {"tied_last_state": "log_rows > 1"}),
        count_duplicate_keys(
            "country_rates",
            log.select(*COUNTRY_COLUMNS).dropna().distinct(),
            ["shipping_country"],
        ),
        count_violations(
            TRANSFER_DESCRIPTION.spellings(log),
            {"bad_transfer": "transfer IS NULL"},
            weight="log_rows",
        ),
        count_violations(
            agreements, {"bad_agreement": "agreement IS NULL"}, weight="log_rows"
        ),
        count_duplicate_keys("agreement_terms", terms, ["agreementid"]),
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def build_vendor_scorecard(log: DataFrame) -> DataFrame:
    """Aggregate volume, delays, returns and profit per vendor and delivery type."""
    valid_df = with_columns(
        build_shipments_with_terms(log).where(f"({REJECT_REASON_EXPR}) IS NULL"),
        transfer_type="transfer.transfer_type",
    )
    delayed_count = f"count_if({END_TIME_COLUMN} > shipping_plan_datetime)"
    return aggregate_by(
        valid_df,
        ["vendorid", "transfer_type"],
        shipments="count(*)",
        delivered=f"count({END_TIME_COLUMN})",
        delayed=delayed_count,
        returned="count_if(state = 'returned')",
        delay_share=f"try_divide({delayed_count}, count({END_TIME_COLUMN}))",
        payment_sum="sum(payment_amount)",
        profit_sum="sum(payment_amount * agreement.agreement_commission)",
    )


def compute_state_durations(log: DataFrame) -> DataFrame:
    """Compute state transition durations per destination, ignoring consecutive duplicate states."""
    states = log.dropna(subset=["shippingid", "state", "state_datetime"]).selectExpr(
        "shippingid",
        "state_datetime",
        "id",
        f"if(state IN {RECEIVED_STATES}, 'received', state) AS state",
        "shipping_country",
    )
    state_changes = (
        OrderedGroups.of(states, ["shippingid"], ["state_datetime", "id"])
        .with_neighbours(previous={"from_state": "state"})
        .where("NOT from_state <=> state")
        .with_neighbours(previous={"entered_at": "state_datetime"})
    )
    transitions = with_columns(
        state_changes.rows.where("from_state IS NOT NULL"),
        to_state="state",
        seconds=whole_seconds_between("entered_at", "state_datetime"),
    )
    return aggregate_by(
        transitions,
        ["shipping_country", "from_state", "to_state"],
        moves="count(*)",
        mean_seconds="avg(seconds)",
        max_seconds="max(seconds)",
    )


def compute_duration_quantiles(log: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of seconds from booking to receipt, per destination and month."""
    delivered_df = with_columns(
        shipments(log, "shipping_country").where(
            f"{END_TIME_COLUMN} >= {START_TIME_COLUMN}"
        ),
        month=month_start(START_TIME_COLUMN),
    )
    quantiles = aggregate_by(
        delivered_df,
        ["shipping_country", "month"],
        shipments="count(*)",
        levels=f"percentile_approx({whole_seconds_between(START_TIME_COLUMN, END_TIME_COLUMN)}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return with_columns(
        quantiles,
        p50_seconds="levels[0]",
        p90_seconds="levels[1]",
        p99_seconds="levels[2]",
    ).drop("levels")
