import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from martsmith import sizing
from martsmith.plans.orders import counters, jobs, sql, vault, vault_views
from martsmith.plans.orders.chain import OrderPipeline
from martsmith.plans.orders.enrichment import ReferenceCatalog
from martsmith.plans.orders.staging import STAGING_TABLE
from martsmith.sources.raw import read_raw
from martsmith.sources.scratch import materialize
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.runner import StreamOptions
from martsmith.streaming.topics import MESSAGE_SCHEMA, FolderTopic, LandedTopic
from tests.building import (
    ts,
    row_multiset,
    force_last_batch_replay,
    make_df,
    split_round_robin,
    get_physical_plan,
    capture_write_plans,
    fail_before_commit,
)
from tests.comparison import assert_matches_sql, run_sql


def order(
    order_id: int,
    status="CLOSED",
    dishes=("soup",),
    sent="2022-03-01 10:00:00",
    **changes,
) -> dict:
    payload = {
        "date": "2022-03-01 09:30:00",
        "cost": 300,
        "payment": 300.0,
        "final_status": status,
        "user": {"id": "u"},
        "restaurant": {"id": "inn"},
        "order_items": [
            {"id": product_id, "price": 150, "quantity": 2} for product_id in dishes
        ],
    }
    return {
        "object_id": order_id,
        "object_type": "order",
        "sent_dttm": sent,
        "payload": {**payload, **changes},
    }


@pytest.fixture
def service(sources):
    def make_menu_item(name: str, category: str | None) -> dict:
        return {"_id": name, "name": name.title(), "category": category}

    inn_menu = [
        make_menu_item("soup", "Starters"),
        make_menu_item("soup", "Ignored"),
        make_menu_item("pie", "Starters"),
        make_menu_item("tea", None),
    ]
    sources.add_documents(
        ("users", "u", "2022-01-01", {"name": "Ann"}),
        ("restaurants", "inn", "2022-01-01", {"name": "Inn", "menu": inn_menu}),
        (
            "restaurants",
            "bar",
            "2022-01-01",
            {"name": "Bar", "menu": [make_menu_item("soup", "Mains")]},
        ),
    )
    return sources


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.order_enrich_stream, sql.ENRICHED_ORDERS),
        (jobs.order_vault_hubs, sql.VAULT_HUBS),
        (jobs.order_vault_links, sql.VAULT_LINKS),
        (jobs.order_vault_satellites, sql.VAULT_SATELLITES),
        (jobs.user_product_counters, sql.USER_PRODUCT_COUNTERS),
        (jobs.user_category_counters, sql.USER_CATEGORY_COUNTERS),
        (jobs.restaurant_category_counters, sql.RESTAURANT_CATEGORY_COUNTERS),
        (jobs.message_quarantine, sql.MESSAGE_QUARANTINE),
        (jobs.vault_current_orders, sql.VAULT_CURRENT_ORDERS),
        (jobs.restaurant_top_products, sql.RESTAURANT_TOP_PRODUCTS),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_staging_matches_sql_and_preserves_full_payloads(spark, data_dir):
    staged = jobs.order_stage_stream(spark, data_dir)
    assert_matches_sql(staged, data_dir, sql.ORDER_STAGING, ("payload",))
    for row in staged.join(
        LandedTopic(data_dir, "orders").read(spark), "msg_offset"
    ).collect():
        assert (
            json.loads(row.payload, parse_float=Decimal)
            == json.loads(row.msg_value, parse_float=Decimal)["payload"]
        )


def test_reports_match_sql_without_broadcast_joins(spark, data_dir, tiny_tasks):
    reports = jobs.order_report_stream(spark, data_dir)
    assert_matches_sql(reports, data_dir, sql.ORDER_REPORTS, ("sent_dttm",))
    assert all(ts(sent).year >= 2022 for (sent,) in row_multiset(reports, "sent_dttm"))


def test_pipeline_handles_out_of_order_messages_stage_failures_and_redelivery(
    spark, data_dir, sources, warehouse
):
    sources.copy(data_dir, "source_documents")
    first_batch, second_batch = split_round_robin(data_dir, "broker_messages", 2)
    sources.add("broker_messages", first_batch)
    jobs.order_chain(spark, sources.dir, warehouse.root)
    sources.add("broker_messages", second_batch)
    for output in (
        "chain/enriched_orders",
        "s_order_cost",
        "user_product_counters_orders",
    ):
        with fail_before_commit(output):
            jobs.order_chain(spark, sources.dir, warehouse.root)
    jobs.order_chain(spark, sources.dir, warehouse.root)
    force_last_batch_replay(warehouse)

    assert_matches_sql(
        jobs.order_chain(spark, sources.dir, warehouse.root),
        data_dir,
        sql.ORDER_PIPELINE_COUNTS,
    )
    assert_matches_sql(
        warehouse.read(STAGING_TABLE), data_dir, sql.ORDER_STAGING, ("payload",)
    )
    assert_matches_sql(vault_views.read_all_hubs(warehouse), data_dir, sql.VAULT_HUBS)
    assert_matches_sql(vault_views.read_all_links(warehouse), data_dir, sql.VAULT_LINKS)
    assert_matches_sql(
        vault_views.read_all_satellites(warehouse), data_dir, sql.VAULT_SATELLITES
    )
    assert_matches_sql(
        counters.USER_PRODUCTS.read(warehouse), data_dir, sql.USER_PRODUCT_COUNTERS
    )
    rejects_sql = f"SELECT * EXCLUDE (topic) FROM ({sql.MESSAGE_QUARANTINE}) WHERE topic = 'orders'"
    assert_matches_sql(
        warehouse.read("orders/quarantine/raw_orders"), data_dir, rejects_sql
    )


def test_menu_tables_share_one_orders_scan_and_match_separate_loads(
    spark, warehouse, tiny_tasks
):
    # The orders with null and duplicate values are synthetic test data.
    soup = ("soup", 1, 1, "Soup", "Starters")
    null_product = (None, None, None, None, None)
    partial_rows = [
        (5, 1, "inn", "Inn", [soup, soup]),
        (5, 1, "inn", "Inn", [soup, soup]),
        (2, 1, "inn", "Old Inn", [("soup", 2, 1, "Broth", "Starters")]),
        (3, None, "bar", None, [soup, ("soup", 1, 1, "Soup", "Mains")]),
        (8, 2, None, None, [null_product, None]),
        (0, 3, "kiosk", "Kiosk", []),
        (1, 4, None, None, None),
    ]
    schema = """msg_offset bigint, order_id bigint, restaurant_id string, restaurant_name string,
        products array<struct<id: string, price: int, quantity: int, name: string, category: string>>,
        received_at timestamp_ntz, order_dt timestamp_ntz, cost int, payment int, status string,
        user_id string, user_name string, user_login string"""
    rows = [
        (
            *row,
            ts(f"2022-03-01 1{9 - row[0]}:00"),
            None,
            3,
            3,
            "CLOSED",
            "u",
            "Ann",
            None,
        )
        for row in partial_rows
    ]
    orders = materialize(make_df(spark, schema, rows), "odd-orders")
    tables = (*vault.HUBS, *vault.LINKS, vault.ORDER_CATEGORY, *vault.SATELLITES)
    baseline_warehouse = Warehouse(spark)
    vault.load_tables(tables, orders, baseline_warehouse)
    with capture_write_plans(spark) as plans:
        vault.load_vault(orders, warehouse)

    for table in tables:
        assert row_multiset(table.read(warehouse)) == row_multiset(
            table.read(baseline_warehouse)
        )
    order_or_user_tables = [
        table for table in tables if {"order", "user"}.intersection(table.entities)
    ]
    assert sum("odd-orders" in plan for plan in plans) == len(order_or_user_tables) + 1


def test_pipeline_counts_all_outputs_in_one_shuffle_including_empty_outputs(
    spark, service
):
    service.add_messages("orders", {1: order(1, user={"id": "stranger"})})
    row_counts = jobs.order_chain(spark, service.dir)
    assert get_physical_plan(row_counts).count("Exchange") == 1
    table_names = (
        table.name for table in (*vault.HUBS, *vault.LINKS, *vault.SATELLITES)
    )
    assert row_counts.dtypes == [
        ("target", "string"),
        ("row_count", "bigint"),
        ("order_cnt_sum", "bigint"),
    ]
    assert row_counts.collect() == [
        ("stg_order_events", 1, None),
        *(
            (name, 0, None)
            for name in ("enriched_orders", "order_reports", *table_names)
        ),
        *((counter.name, 0, 0) for counter in counters.COUNTER_TABLES),
    ]


def test_enriched_message_has_nested_payload(spark, service, warehouse):
    service.add_messages("orders", {5: order(1, dishes=("soup", "soup"))})
    jobs.order_enrich_stream(spark, service.dir, warehouse.root)
    (message,) = (
        FolderTopic(warehouse.path("topics/enriched_orders")).read(spark).collect()
    )
    assert json.loads(message.msg_value) == {
        "object_id": 1,
        "object_type": "order",
        "payload": {
            "id": 1,
            "date": "2022-03-01 09:30:00",
            "cost": 300,
            "payment": 300,
            "status": "CLOSED",
            "restaurant": {"id": "inn", "name": "Inn"},
            "user": {"id": "u", "name": "Ann"},
            "products": [
                {
                    "id": "soup",
                    "price": 150,
                    "quantity": 2,
                    "name": "Soup",
                    "category": "Starters",
                }
            ]
            * 2,
        },
    }


def test_rejected_message_gets_first_matching_reason(spark, service):
    # The invalid messages are synthetic test data.
    unknown_user = {"id": "U"}
    unknown_restaurant = {"id": "closed down"}
    cases = [
        (json.dumps(order(1))[:-1], "invalid_json"),
        ([order(1)], "invalid_json"),
        (json.dumps(order(1)) + ',"x":1', "invalid_json"),
        (order(1, dishes=(), cost=-1), "incomplete"),
        (order(1, order_items=[None]), "incomplete"),
        (order(1, date="unknown"), "incomplete"),
        (order(1, payment=-0.01, user=unknown_user), "negative_amount"),
        (order(1, user=unknown_user, restaurant=unknown_restaurant), "unknown_user"),
        (order(1, restaurant=unknown_restaurant), "unknown_restaurant"),
        (order(1, dishes=("soup", "tea")), "unknown_product"),
        (order(1, dishes=("pie",), restaurant={"id": "bar"}), "unknown_product"),
    ]
    service.add_messages(
        "orders",
        {**{offset: case[0] for offset, case in enumerate(cases)}, 99: order(1)},
    )
    rejected = row_multiset(
        jobs.message_quarantine(spark, service.dir), "msg_offset", "reason"
    )
    assert rejected == row_multiset(
        [(offset, case[1]) for offset, case in enumerate(cases)]
    )


def test_catalog_refreshes_when_document_arrives_out_of_order(spark, service):
    service.add_messages("orders", {1: order(1, user={"id": "newcomer"})})
    messages = LandedTopic(service.dir, "orders").read(spark)
    catalog = ReferenceCatalog(
        spark, lambda: read_raw(spark, service.dir, "source_documents")
    )
    assert catalog.check(messages).first().reason == "unknown_user"
    service.add(
        "source_documents",
        [(0, "users", "newcomer", ts("2022-03-01"), '{"name": "Bo"}')],
    )
    assert catalog.check(messages).first().user_name == "Bo"


def test_service_accepts_user_added_between_batches_and_resumes_after_restart(
    spark, service, warehouse
):
    catalog = ReferenceCatalog(
        spark, lambda: read_raw(spark, service.dir, "source_documents")
    )
    topic = FolderTopic(warehouse.path("incoming"))
    stream_options = StreamOptions(every="200 milliseconds")
    pipeline = OrderPipeline(topic, catalog, warehouse, pace=stream_options)

    def publish_order(offset: int) -> None:
        message = json.dumps(order(offset, user={"id": "newcomer"}))
        topic.publish(
            make_df(spark, MESSAGE_SCHEMA, [(offset, ts("2022-03-01"), message)]),
            str(offset),
        )

    with pipeline.serving() as streams:
        publish_order(1)
        streams.catch_up()
        service.add_documents(("users", "newcomer", "2022-03-01", {"name": "Bo"}))
        publish_order(2)
        streams.catch_up()
    publish_order(3)
    Path(warehouse.path("STOP")).touch()
    jobs.order_service(
        spark, service.dir, warehouse.root, topic.path, every=stream_options.every
    )
    assert not spark.streams.active
    outcomes = dict(pipeline.outcomes().select("msg_offset", "outcome").collect())
    assert (
        outcomes == {1: "unknown_user", 2: "accepted", 3: "accepted"}
        and pipeline.outcomes().count() == 3
    )
    assert row_multiset(
        counters.USER_PRODUCTS.read(warehouse), "order_cnt"
    ) == row_multiset([(2,)])


def test_service_repartitions_only_raw_messages(spark, service, warehouse, monkeypatch):
    monkeypatch.setattr(sizing, "TRIVIAL_BYTES", 0)
    catalog = ReferenceCatalog(
        spark, lambda: read_raw(spark, service.dir, "source_documents")
    )
    topic = FolderTopic(warehouse.path("incoming"))
    pipeline = OrderPipeline(
        topic, catalog, warehouse, pace=StreamOptions(every="200 milliseconds")
    )
    # The null, empty and duplicate messages are synthetic test data.
    valid_json = json.dumps(order(1))
    null_user_json = json.dumps(order(2, user={"id": None}))
    messages = [
        (1, valid_json),
        (1, valid_json),
        (2, valid_json),
        (3, None),
        (4, ""),
        (5, null_user_json),
    ]
    topic.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [(offset, ts("2022-03-01"), text) for offset, text in messages],
        ),
        "1",
    )
    with capture_write_plans(spark) as plans, pipeline.serving() as streams:
        streams.catch_up()

    assert sum("RoundRobinPartitioning" in plan for plan in plans) == 2
    assert "Exchange" not in get_physical_plan(pipeline.outcomes())
    assert row_multiset(pipeline.outcomes(), "msg_offset", "outcome") == row_multiset(
        [
            (1, "accepted"),
            (1, "accepted"),
            (2, "accepted"),
            (3, "invalid_json"),
            (4, "invalid_json"),
            (5, "incomplete"),
        ]
    )
    assert row_multiset(
        counters.USER_PRODUCTS.read(warehouse), "product_name", "order_cnt"
    ) == row_multiset([("Soup", 1)])


def test_staging_requires_payload_object_but_does_not_validate_its_fields(
    spark, service, warehouse
):
    payloads = [{"cost": "much"}, None, [1], '{"cost": 1}']
    service.add_messages(
        "orders",
        {n: {**order(n), "payload": payload} for n, payload in enumerate(payloads)},
    )
    staged = jobs.order_stage_stream(spark, service.dir, warehouse.root)
    assert row_multiset(staged, "object_id", "payload", "cost") == row_multiset(
        [(0, '{"cost":"much"}', None)]
    )
    assert warehouse.read("orders/quarantine/staging").count() == 3


def test_staged_payload_preserves_numeric_literals_and_duplicate_keys(spark, service):
    # The payload is synthetic test data.
    payload = '{"cost":1.234567890123456789E13,"huge":1E400,"n":"s\\"1","n":[-0.10,true,null]}'
    message = json.dumps({**order(1), "payload": None}).replace("null", payload)
    service.add_messages("orders", {1: message, 2: message + ',"x":1'})
    staged = row_multiset(
        jobs.order_stage_stream(spark, service.dir), "msg_offset", "payload", "cost"
    )
    assert staged == row_multiset([(1, payload, Decimal("12345678901234.56789"))])


def test_previously_seen_status_adds_no_row_and_categories_are_scoped_to_order(
    spark, service
):
    for hour, status in enumerate(("CLOSED", "CANCELLED", "CLOSED")):
        service.add_messages(
            "orders",
            {hour: order(1, status, ("soup", "pie"))},
            received=f"2022-03-01 1{hour}:00",
        )
    service.add_messages("orders", {9: order(2, restaurant={"id": "bar"})})
    current_orders = jobs.vault_current_orders(spark, service.dir)
    assert row_multiset(
        current_orders, "status", "product_count", "category_count"
    ) == row_multiset([("CANCELLED", 2, 1), ("CLOSED", 1, 1)])


def test_order_is_counted_once_across_batches_and_cancellation_does_not_decrement(
    spark, service
):
    service.add_messages(
        "orders",
        {1: order(1, "OPEN", ("soup", "soup", "pie")), 2: order(2, "CANCELLED")},
    )
    service.add_messages("orders", {3: order(1), 4: order(1, "CANCELLED"), 5: order(3)})
    counts = jobs.user_category_counters(spark, service.dir, batch_bytes=1)
    assert row_multiset(counts, "category_name", "order_cnt") == row_multiset(
        [("Starters", 2)]
    )


def test_hourly_metrics_move_updated_order_to_new_hour_and_ignore_stale_replay(
    spark, service
):
    updated_order = order(
        1, "CANCELLED", sent="2022-03-01 11:00:00", date="2022-03-01 10:59:59"
    )
    for offset, message in enumerate((order(1), updated_order, order(1))):
        service.add_messages("orders", {offset: message})
    metrics = jobs.restaurant_hourly_orders_stream(spark, service.dir, batch_bytes=1)
    assert row_multiset(metrics) == row_multiset(
        [("inn", ts("2022-03-01 10:00"), 1, 0, 1, 0)]
    )


def test_hourly_metrics_recover_from_failure_between_table_commits(
    spark, data_dir, sources, warehouse, tiny_tasks
):
    for batch in split_round_robin(data_dir, "broker_messages", 2):
        sources.add("broker_messages", batch)
        with fail_before_commit("restaurant_hourly_orders"):
            jobs.restaurant_hourly_orders_stream(spark, sources.dir, warehouse.root)
        metrics = jobs.restaurant_hourly_orders_stream(
            spark, sources.dir, warehouse.root
        )
    assert_matches_sql(metrics, data_dir, sql.RESTAURANT_HOURLY_ORDERS)


def test_recommendations_exclude_ordered_products_and_beat_bestsellers_on_holdout(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for row in run_sql(data_dir, sql.USER_ORDERED_PRODUCTS).to_pylist():
        (holdout if row["later"] else train)[row["user_id"]].add(row["product_id"])
    for row in sorted(jobs.product_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    assert recommendations.keys() == train.keys()
    hits = bestseller_hits = 0
    for user, rows in recommendations.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) - train[user]) == 10 and all(
            product in user_counts for product in products
        )
        hits += bool(holdout[user].intersection(products))
        bestseller_hits += bool(
            holdout[user].intersection(
                [p for p in bestsellers if p not in train[user]][:10]
            )
        )
    assert hits > bestseller_hits


def test_recommendations_match_brute_force_scoring(spark, service, either_plan):
    rng = random.Random(6)
    visits = [
        (f"u{rng.choice([0, rng.randrange(12)])}", f"r{rng.randrange(4)}")
        for _ in range(150)
    ]
    purchases = [
        (user, restaurant, f"d{rng.randrange(45)}") for user, restaurant in visits
    ]
    messages = (
        order(n, dishes=[p], user={"id": u}, restaurant={"id": r})
        for n, (u, r, p) in enumerate(purchases)
    )
    service.add_messages("orders", dict(enumerate(messages)))

    def compute_score(user: str, product: str, restaurant: str | None) -> float:
        scoped_purchases = [
            purchase for purchase in purchases if restaurant in (None, purchase[1])
        ]
        affinity = (visits.count((user, restaurant)) if restaurant else 1) / (
            sum(u == user for u, _ in visits) + 1
        )
        return (
            affinity
            / (len({u for u, _, _ in scoped_purchases}) + 1)
            * len({u for u, _, p in scoped_purchases if p == product})
        )

    recommendations = sorted(jobs.product_recommendations(spark, service.dir).collect())
    for user, rows in groupby(recommendations, lambda row: row.user_id):
        candidates = {product for _, _, product in purchases} - {
            product for buyer, _, product in purchases if buyer == user
        }
        scores = [
            max(
                compute_score(user, product, restaurant)
                for restaurant in (None, "r0", "r1", "r2", "r3")
            )
            for product in candidates
        ]
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores, reverse=True)[:10]
        )


def test_user_gets_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, service
):
    overrides = {"user": {"id": "v"}, "restaurant": {"id": "bar"}}
    service.add_messages(
        "orders",
        {
            1: order(1, dishes=("a", "b")),
            2: order(2, dishes=("a", "b", "c", "d"), **overrides),
        },
    )
    recommendations = row_multiset(
        jobs.product_recommendations(spark, service.dir),
        "user_id",
        "place",
        "product_id",
    )
    assert recommendations == row_multiset([("u", 1, "c"), ("u", 2, "d")])
