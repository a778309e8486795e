import json
from datetime import date
from decimal import Decimal

import pytest

from martsmith.plans.couriers import jobs, sql
from martsmith.plans.couriers.ledger import Tier
from martsmith.plans.couriers.pages import read_page_files
from tests.building import row_multiset
from tests.comparison import assert_matches_sql, assert_one_to_one


def make_delivery(
    delivery_id: str, courier_id: str | None, rating: int | None, amount: float | None
) -> dict:
    ids = {
        "delivery_id": delivery_id,
        "order_id": delivery_id,
        "courier_id": courier_id,
    }
    return {
        **ids,
        "delivery_ts": "2022-01-05 10:00:00.123456",
        "rate": rating,
        "sum": amount,
        "tip_sum": 10,
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.delivery_facts, sql.DELIVERY_FACTS),
        (jobs.courier_ledger, sql.COURIER_LEDGER),
        (jobs.delivery_order_reconciliation, sql.DELIVERY_ORDER_RECONCILIATION),
    ],
)
def test_job_matches_reference_sql(spark, any_data_dir, job, statement):
    assert_matches_sql(job(spark, any_data_dir), any_data_dir, statement)


def test_courier_dimension_matches_reference_sql_with_stable_ids(
    spark, data_dir, warehouse
):
    first_df, second_df = (
        jobs.courier_dimension(spark, data_dir, warehouse.root) for _ in range(2)
    )
    assert_matches_sql(second_df, data_dir, sql.COURIER_DIMENSION, ("id",))
    assert_one_to_one(first_df.union(second_df), "id", "courier_id")


def test_payout_at_tier_boundaries(spark, sources):
    ratings_by_courier = {
        "3.5": [3, 4],
        "4": [4],
        "4.5": [4, 5],
        "4.9": [4] + [5] * 9,
        "4.125": [4] * 7 + [5],
        "unrated": [None],
    }
    records = [
        make_delivery(
            f"{courier_id}/{n}", courier_id, rating, 10_000 if n == 0 else None
        )
        for courier_id, ratings in ratings_by_courier.items()
        for n, rating in enumerate(ratings)
    ]
    sources.add("courier_pages", [(1, "deliveries", 0, json.dumps(records))])
    assert row_multiset(
        jobs.courier_ledger(spark, sources.dir), "string(rate_avg)", "courier_order_sum"
    ) == row_multiset(
        [
            ("3.50", 500 + 100),
            ("4.00", 700),
            ("4.50", 800 + 175),
            ("4.90", 2800),
            ("4.13", 700 + 7 * 150),
            (None, None),
        ]
    )
    flat_rate_df = jobs.courier_ledger(
        spark, sources.dir, tiers=[Tier(None, Decimal("0.5"), Decimal(0))]
    )
    assert row_multiset(flat_rate_df, "courier_order_sum") == {(5000,): 5, (None,): 1}


def test_keeps_latest_valid_record_and_quarantines_invalid_records(
    spark, sources, warehouse
):
    # The malformed pages are synthetic test data.
    bodies = [
        json.dumps([make_delivery("a", "c", 5, 1), make_delivery("a", "c", None, 2)]),
        json.dumps([make_delivery("a", None, 1, 3), 7]),
        json.dumps([make_delivery("a", "c", 1, 4), make_delivery("b", "c", 1, 4)])[
            :-20
        ],
        json.dumps(make_delivery("a", "c", 1, 5)),
        None,
        "[]",
        json.dumps([make_delivery("z", "c", 1, 6)]) + ',"next":50',
    ]
    sources.add(
        "courier_pages",
        [(page_no, "deliveries", 0, body) for page_no, body in enumerate(bodies)],
    )
    assert row_multiset(
        jobs.delivery_facts(spark, sources.dir, warehouse.root), "rate", "order_sum"
    ) == row_multiset([(None, 2)])
    assert row_multiset(
        warehouse.read("couriers/stg_deliveries_rejects"), "page_no", "reason"
    ) == row_multiset(
        [(1, "missing_id")] * 2
        + [(page_no, "unreadable_page") for page_no in (2, 3, 4, 6)]
    )


def test_reads_pages_from_individual_files(spark, tmp_path):
    (tmp_path / "couriers").mkdir()
    (tmp_path / "couriers" / "12-550.json").write_text("[\n]")
    assert row_multiset(read_page_files(spark, str(tmp_path))) == row_multiset(
        [(12, "couriers", 550, "[\n]")]
    )


def test_computes_totals_per_payout_date_from_page_files(spark, tmp_path):
    pages = {
        "couriers/1-0": json.dumps([{"_id": "c", "name": "Cy"}]),
        "deliveries/2-0": json.dumps(
            [make_delivery("a", "c", 5, 3_000), make_delivery("b", "unlisted", None, 1)]
        ),
        "deliveries/3-50": "",
    }
    for name, body in pages.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.json").write_text(body)
    expected = [(2022, 1, date(2022, 2, 10), 2, 1, 1, 2, 20, Decimal("309.5"))]
    assert row_multiset(
        jobs.courier_files_payout(spark, str(tmp_path))
    ) == row_multiset(expected)


def test_reconciliation_reports_first_applicable_finding_per_order(spark, sources):
    statuses = dict.fromkeys(("fine", "lost", "twice", "dear"), "CLOSED") | {
        "early": "OPEN",
        "off": "CANCELLED",
    }
    for order_id, status in statuses.items():
        sources.add_documents(
            ("orders", order_id, "2022-01-01", {"final_status": status, "cost": 5})
        )
    deliveries = [
        make_delivery(order_id, "c", 5, 5.0)
        for order_id in ("fine", "early", "twice", "stray")
    ]
    deliveries += [
        make_delivery("dear", "c", 5, 6),
        {**make_delivery("twice", "c", 5, 5), "delivery_id": "again"},
    ]
    sources.add("courier_pages", [(1, "deliveries", 0, json.dumps(deliveries))])
    findings_df = jobs.delivery_order_reconciliation(spark, sources.dir)
    assert row_multiset(
        findings_df, "order_id", "finding", "deliveries", "delivered_sum"
    ) == row_multiset(
        [
            ("stray", "unknown_order", 1, 5),
            ("lost", "not_delivered", 0, None),
            ("early", "not_closed", 1, 5),
            ("twice", "delivered_twice", 2, 10),
            ("dear", "amount_differs", 1, 6),
        ]
    )
