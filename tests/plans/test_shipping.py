from dataclasses import replace
from decimal import Decimal

import pytest

from martsmith.operators.audit import ConstraintError
from martsmith.plans.shipping import jobs, sql
from martsmith.plans.shipping.migration import ShippingTables
from martsmith.sources.raw import read_raw
from tests.building import ts, row_multiset, force_last_batch_replay, split_round_robin
from tests.comparison import assert_matches_sql, assert_one_to_one, run_sql


def make_log_row(
    row_id: int, shipment_id: int, state: str, time: str, **overrides
) -> dict:
    return {
        "id": row_id,
        "shippingid": shipment_id,
        "state": state,
        "state_datetime": ts(time),
        "payment_amount": Decimal("100.10"),
        "shipping_plan_datetime": ts("2022-01-03 12:00"),
        "shipping_country": "north",
        "shipping_country_base_rate": Decimal("0.010"),
        "shipping_transfer_description": "1p::van",
        "shipping_transfer_rate": Decimal("0.020"),
        "vendor_agreement_description": "7:a-1:0.03:0.1",
        **overrides,
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.shipping_agreements, sql.SHIPPING_AGREEMENTS),
        (jobs.shipping_status, sql.SHIPPING_STATUS),
        (jobs.shipping_datamart, sql.SHIPPING_DATAMART),
        (jobs.shipping_constraint_audit, sql.SHIPPING_CONSTRAINT_AUDIT),
        (jobs.shipping_vendor_scorecard, sql.SHIPPING_VENDOR_SCORECARD),
        (jobs.shipping_state_durations, sql.SHIPPING_STATE_DURATIONS),
    ],
)
def test_job_matches_sql(spark, any_data_dir, job, statement):
    assert_matches_sql(job(spark, any_data_dir), any_data_dir, statement)


def test_shipment_foreign_keys_match_lookup_tables(spark, any_data_dir):
    countries_df = jobs.shipping_country_rates(spark, any_data_dir)
    transfers_df = jobs.shipping_transfers(spark, any_data_dir)
    info_df = jobs.shipping_info(spark, any_data_dir)
    surrogate_keys = ("shipping_country_id", "transfer_type_id")
    assert_matches_sql(
        countries_df, any_data_dir, sql.SHIPPING_COUNTRY_RATES, surrogate_keys
    )
    assert_matches_sql(
        transfers_df, any_data_dir, sql.SHIPPING_TRANSFERS, surrogate_keys
    )
    assert_matches_sql(info_df, any_data_dir, sql.SHIPPING_INFO, surrogate_keys)
    for lookup_df in (countries_df, transfers_df):
        assert_one_to_one(lookup_df, *lookup_df.columns)
        assert set(row_multiset(info_df, *lookup_df.columns)) <= set(
            row_multiset(lookup_df)
        )


def test_migration_handles_ties_misspellings_and_changed_terms(
    spark, sources, warehouse
):
    sources.add(
        "shipping_log",
        [
            make_log_row(1, 1, "booked", "2022-01-01 12:00"),
            make_log_row(2, 1, "recieved", "2022-01-05 11:00"),
            make_log_row(
                3,
                1,
                "returned",
                "2022-01-05 11:00",
                vendor_agreement_description="7:a-1:0.03:0.2",
            ),
            make_log_row(4, 2, "booked", "2022-01-02 12:00"),
            make_log_row(5, 2, "received", "2022-01-01 07:00"),
            make_log_row(
                6,
                3,
                "booked",
                "2022-01-01 12:00",
                vendor_agreement_description="7:a-1:n/a:0.1",
            ),
        ],
    )
    tables = ShippingTables.migrate(
        read_raw(spark, sources.dir, "shipping_log"), warehouse
    )
    columns = (
        "shippingid",
        "full_day_at_shipping",
        "delay_day_at_shipping",
        "string(vat)",
        "string(profit)",
    )
    expected = [(1, 3, 1, "6.00600", "20.02000"), (2, -1, None, "6.00600", "10.01000")]
    assert row_multiset(tables.datamart(), *columns) == row_multiset(expected)
    assert row_multiset(
        tables.datamart(days_if_on_time=0), "delay_day_at_shipping"
    ) == row_multiset([(1,), (0,)])
    assert row_multiset(
        warehouse.read("shipping/info_rejects"), "shippingid", "defect"
    ) == row_multiset([(3, "bad_agreement")])
    assert row_multiset(
        warehouse.read("shipping/agreements_conflicts")
    ) == row_multiset([(7, 2)])
    assert row_multiset(warehouse.read("shipping/agreements_rejects")) == row_multiset(
        [("7:a-1:n/a:0.1", 1)]
    )
    with pytest.raises(ConstraintError, match="unknown transfer_type_id: 2"):
        replace(tables, transfers=tables.transfers.limit(0)).check()


def test_status_stream_handles_out_of_order_events_restart_and_replay(
    spark, data_dir, sources, warehouse, either_plan
):
    for batch in split_round_robin(data_dir, "shipping_log", 3):
        sources.add("shipping_log", batch)
        status_df = jobs.shipping_status_stream(spark, sources.dir, warehouse.root)
        force_last_batch_replay(warehouse)
    assert_matches_sql(status_df, data_dir, sql.SHIPPING_LIVE_STATUS)


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, any_data_dir):
    estimates = {
        tuple(row[:2]): row
        for row in jobs.shipping_duration_quantiles(spark, any_data_dir).collect()
    }
    groups = run_sql(any_data_dir, sql.DELIVERY_SECONDS).to_pylist()
    assert len(estimates) == len(groups)
    for group in groups:
        row, durations = (
            estimates[group["shipping_country"], group["month"]],
            group["seconds"],
        )
        assert row.shipments == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in durations
            assert sum(duration < estimate for duration in durations) <= (
                quantile + 0.005
            ) * len(durations)
            assert sum(duration <= estimate for duration in durations) >= (
                quantile - 0.005
            ) * len(durations)


def test_delay_model_meets_minimum_auc_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = jobs.shipping_delay_model(spark, data_dir)
    assert_matches_sql(
        predictions_df, data_dir, sql.DELAYS_SINCE_APRIL, ("delay_probability",)
    )
    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert predictions_pdf.delay_probability.between(0, 1).all()
    delayed_scores, on_time_scores = (
        predictions_pdf.delay_probability[predictions_pdf.is_delay == label].to_numpy()
        for label in (1, 0)
    )
    assert (delayed_scores[:, None] > on_time_scores).mean() >= 0.75


def test_delay_model_scores_every_holdout_shipment(spark, any_data_dir):
    predictions_df = jobs.shipping_delay_model(spark, any_data_dir)
    assert_matches_sql(
        predictions_df, any_data_dir, sql.DELAYS_SINCE_APRIL, ("delay_probability",)
    )
    assert set(row_multiset(predictions_df, "delay_probability BETWEEN 0 AND 1")) == {
        (True,)
    }


def test_audit_counts_violations_at_grain_of_each_rule(spark, sources):
    conflicting_rates = {
        "shipping_country_base_rate": Decimal("0.5"),
        "vendor_agreement_description": "7:a-1:0.04:0.1",
    }
    invalid_fields = {
        "shipping_transfer_description": "1p",
        "vendor_agreement_description": None,
    }
    log_rows = [
        make_log_row(1, 1, "booked", "2022-01-01"),
        make_log_row(2, 1, "queued", "2022-01-01", vendorid=5),
    ]
    log_rows += [make_log_row(3, 2, "booked", "2022-01-01", **conflicting_rates)]
    log_rows += [
        make_log_row(n, None, "booked", "2022-01-01", **invalid_fields) for n in (4, 5)
    ]
    sources.add("shipping_log", log_rows)
    assert dict(jobs.shipping_constraint_audit(spark, sources.dir).collect()) == {
        **dict.fromkeys(("null_shippingid", "bad_transfer", "bad_agreement"), 2),
        **dict.fromkeys(
            (
                "conflicting_facts",
                "tied_last_state",
                "country_rates",
                "agreement_terms",
            ),
            1,
        ),
    }


def test_scorecard_delay_rate_uses_only_delivered_shipments(spark, sources):
    states = [
        (1, "received", "03 12:00"),
        (2, "recieved", "04 00:00"),
        (2, "returned", "05 00:00"),
    ]
    states += [(3, "booked", "01 00:00")]
    log_rows = [
        make_log_row(n, shipment_id, state, f"2022-01-{time}")
        for n, (shipment_id, state, time) in enumerate(states)
    ]
    sources.add(
        "shipping_log",
        [
            *log_rows,
            make_log_row(9, 4, "received", "2022-01-09", shipping_country=None),
        ],
    )
    expected = (None, "1p", 3, 2, 1, 1, 0.5, Decimal("300.30"), Decimal("30.03"))
    assert row_multiset(
        jobs.shipping_vendor_scorecard(spark, sources.dir)
    ) == row_multiset([expected])


def test_transition_duration_starts_at_first_of_consecutive_equal_states(
    spark, sources
):
    states = [
        (1, "booked", "00:00"),
        (1, "booked", "00:05"),
        (1, "recieved", "00:10:00.9"),
        (1, "received", "00:20"),
    ]
    states += [(2, "booked", "00:00"), (2, "received", "00:05")]
    sources.add(
        "shipping_log",
        [
            make_log_row(n, *id_and_state, f"2022-01-01 {time}")
            for n, (*id_and_state, time) in enumerate(states)
        ],
    )
    assert row_multiset(
        jobs.shipping_state_durations(spark, sources.dir)
    ) == row_multiset([("north", "booked", "received", 2, 450, 600)])
