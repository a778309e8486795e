import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martsmith.plans.settlement import jobs, report, sql
from tests.building import ts, row_multiset, fail_before_commit
from tests.comparison import assert_matches_sql, assert_one_to_one


def make_restaurant_document(
    day: int, *products: tuple[str, float], name: str = "Inn"
) -> tuple:
    menu_items = [
        {"_id": product_id, "name": product_id.upper(), "price": price}
        for product_id, price in products
    ]
    return "restaurants", "r", f"2022-01-{day:02d}", {"name": name, "menu": menu_items}


def make_user_document(day: int, name: str) -> tuple:
    return "users", "u", f"2022-01-{day:02d}", {"name": name}


def order(
    key: str, day: int, status: str = "CLOSED", updated: str = "2022-01-31"
) -> tuple:
    references = {"user": {"id": "u"}, "restaurant": {"id": "r"}}
    return (
        "orders",
        key,
        updated,
        {"date": f"2022-01-{day:02d} 12:00:00", "final_status": status, **references},
    )


def make_bonus_transaction(
    event_id: int, key: str, product_id: str, event_time: str = "2022-01-31"
) -> tuple:
    payment = {
        "product_id": product_id,
        "price": 100,
        "product_cost": 100,
        "bonus_payment": 10,
    }
    return (
        event_id,
        ts(event_time),
        "bonus_transaction",
        json.dumps({"order_id": key, "product_payments": [payment]}),
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.documents_next_batch, sql.DOCUMENTS_NEXT_BATCH),
        (jobs.dds_product_history, sql.DDS_PRODUCT_HISTORY),
        (jobs.sales_at_menu_price, sql.SALES_AT_MENU_PRICE),
        (jobs.bonus_user_accounts, sql.BONUS_USER_ACCOUNTS),
        (jobs.settlement_report, sql.SETTLEMENT_REPORT),
        (jobs.settlement_late_corrections, sql.SETTLEMENT_LATE_CORRECTIONS),
    ],
)
def test_job_matches_sql(spark, any_data_dir, job, statement):
    assert_matches_sql(job(spark, any_data_dir), any_data_dir, statement)


def test_dds_layer_matches_sql_when_loaded_table_by_table(
    spark, any_data_dir, warehouse
):
    for job, statement, natural_key in (
        (jobs.dds_users, sql.DDS_USERS, ["user_id"]),
        (jobs.dds_restaurants, sql.DDS_RESTAURANTS, ["restaurant_id"]),
        (jobs.dds_timestamps, sql.DDS_TIMESTAMPS, ["ts"]),
        (jobs.dds_products, sql.DDS_PRODUCTS, ["restaurant_id", "product_id"]),
        (jobs.dds_orders, sql.DDS_ORDERS, ["order_key"]),
    ):
        df = job(spark, any_data_dir, warehouse.root)
        assert_matches_sql(
            df,
            any_data_dir,
            statement,
            ("id", "user_sk", "restaurant_sk", "timestamp_sk"),
        )
        assert_one_to_one(df, "id", *natural_key)
    for surrogate_key, natural_key in (
        ("user_sk", "user_id"),
        ("restaurant_sk", "restaurant_id"),
        ("timestamp_sk", "second"),
    ):
        assert_one_to_one(
            df.selectExpr("*", "left(string(order_ts), 19) AS second"),
            surrogate_key,
            natural_key,
        )
    assert_matches_sql(
        jobs.dds_product_sales(spark, any_data_dir, warehouse.root),
        any_data_dir,
        sql.DDS_PRODUCT_SALES,
    )


@pytest.mark.parametrize(
    ("job", "state", "statement"),
    [
        (jobs.outbox_incremental_copy, "load_state/bonus_outbox", sql.OUTBOX_STAGING),
        (
            jobs.documents_incremental_copy,
            "load_state/documents_by_update_ts",
            sql.DOCUMENTS_STAGING,
        ),
    ],
)
def test_incremental_copy_recovers_from_failure_before_watermark_commit(
    spark, data_dir, warehouse, job, state, statement
):
    with fail_before_commit(state):
        job(spark, data_dir, warehouse.root, batch_rows=50)
    assert_matches_sql(
        job(spark, data_dir, warehouse.root, batch_rows=300), data_dir, statement
    )
    state_version = warehouse.table(f"settlement/{state}").version
    assert_matches_sql(job(spark, data_dir, warehouse.root), data_dir, statement)
    assert warehouse.table(f"settlement/{state}").version == state_version > 2


def test_incremental_report_matches_full_load_after_failure(
    spark, data_dir, sources, warehouse, tiny_tasks
):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("source_documents", "bonus_outbox")
    }
    tables = {
        name: table.sort_by(table.column_names[0]) for name, table in tables.items()
    }
    sources.add("source_documents", tables["source_documents"][:200])
    sources.add("bonus_outbox", tables["bonus_outbox"][:500])
    jobs.settlement_report(spark, sources.dir, warehouse.root)
    sources.add("source_documents", tables["source_documents"][200:])
    sources.add("bonus_outbox", tables["bonus_outbox"][500:])
    with fail_before_commit("dm_orders"):
        jobs.settlement_report(spark, sources.dir, warehouse.root)
    assert_matches_sql(
        jobs.settlement_report(spark, sources.dir, warehouse.root),
        data_dir,
        sql.SETTLEMENT_REPORT,
    )


def test_report_recomputes_only_changed_days(spark, sources, warehouse):
    def refresh_and_get_editions() -> dict:
        jobs.settlement_report(spark, sources.dir, warehouse.root)
        report_df = warehouse.read(report.REPORT_TABLE)
        assert_matches_sql(
            report_df.drop("edition"), sources.dir, sql.SETTLEMENT_REPORT
        )
        return dict(report_df.selectExpr("day(settlement_date)", "edition").collect())

    order_days = {"a": 1, "b": 2, "c": 2, "d": 3, "e": 4}
    sources.add_documents(
        make_user_document(1, "Ann"),
        make_restaurant_document(1, ("soup", 5), ("pie", 5)),
        *map(order, order_days, order_days.values()),
    )
    sources.add(
        "bonus_outbox",
        [
            make_bonus_transaction(n, key, "pie" if key == "e" else "soup")
            for n, key in enumerate(order_days)
        ],
    )
    assert refresh_and_get_editions() == {1: 1, 2: 1, 3: 1, 4: 1}
    files_before = set(Path(warehouse.root).rglob("*"))
    assert (
        refresh_and_get_editions() == {1: 1, 2: 1, 3: 1, 4: 1}
        and set(Path(warehouse.root).rglob("*")) == files_before
    )

    cancelled_order = order("b", 2, "CANCELLED", updated="2022-05-01")
    redated_order = order("d", 9, updated="2022-05-01")
    sources.add_documents(
        cancelled_order, redated_order, make_restaurant_document(2, ("soup", 6))
    )
    assert refresh_and_get_editions() == {1: 1, 2: 2, 9: 2}
    sources.add("bonus_outbox", [make_bonus_transaction(8, "a", "soup")])
    assert refresh_and_get_editions() == {1: 3, 2: 2, 9: 2}
    sources.add_documents(
        make_restaurant_document(3, ("soup", 6), ("pie", 5), name="Tavern")
    )
    assert refresh_and_get_editions() == {1: 4, 2: 4, 4: 4, 9: 4}


def test_orders_in_same_second_keep_precision_and_share_timestamp_key(
    spark, sources, warehouse
):
    order_times = {"a": "2022-01-02 12:00:00.750", "b": "2022-01-02 12:00:00"}
    order_documents = [
        (*order(key, 2)[:3], {**order(key, 2)[3], "date": order_time})
        for key, order_time in order_times.items()
    ]
    sources.add_documents(
        make_user_document(1, "Ann"), make_restaurant_document(1), *order_documents
    )
    orders_df = jobs.dds_orders(spark, sources.dir, warehouse.root)
    (timestamp_row,) = jobs.dds_timestamps(spark, sources.dir, warehouse.root).collect()
    assert row_multiset(orders_df, "order_ts", "timestamp_sk") == row_multiset(
        [(ts(order_time), timestamp_row.id) for order_time in order_times.values()]
    )


def test_sales_fact_retains_discontinued_products(spark, sources):
    sources.add_documents(
        make_user_document(1, "Ann"),
        make_restaurant_document(1, ("soup", 5)),
        make_restaurant_document(5),
        order("o", 2),
    )
    sources.add(
        "bonus_outbox",
        [
            make_bonus_transaction(1, "o", "soup"),
            make_bonus_transaction(2, "o", "never offered"),
        ],
    )
    assert row_multiset(
        jobs.dds_product_sales(spark, sources.dir), "product_id"
    ) == row_multiset([("soup",)])


def test_sale_is_deferred_until_order_and_user_arrive(spark, sources, warehouse):
    sources.add("bonus_outbox", [make_bonus_transaction(1, "o", "soup")])
    counts = []
    for documents in (
        [make_restaurant_document(1, ("soup", 5))],
        [order("o", 2)],
        [make_user_document(3, "Ann")],
        [],
    ):
        sources.add_documents(*documents)
        counts.append(
            jobs.dds_product_sales(spark, sources.dir, warehouse.root).count()
        )
    assert counts == [0, 0, 1, 1]


def test_user_upsert_preserves_id_and_ignores_stale_versions(spark, sources, warehouse):
    user_rows = []
    for version in (
        make_user_document(1, "Ann"),
        make_user_document(5, "Anne"),
        make_user_document(1, "Ann"),
    ):
        sources.add_documents(version)
        user_rows += jobs.dds_users(spark, sources.dir, warehouse.root).collect()
    assert [row.user_name for row in user_rows] == ["Ann", "Anne", "Anne"]
    assert len({row.id for row in user_rows}) == 1


def test_relisted_product_reuses_id_with_new_validity_period(spark, sources, warehouse):
    snapshots = []
    for version in (
        make_restaurant_document(1, ("soup", 5), ("soup", 9)),
        make_restaurant_document(5),
        make_restaurant_document(9, ("soup", 5.0)),
        make_restaurant_document(3, ("soup", 6)),
    ):
        sources.add_documents(version)
        snapshots.append(
            row_multiset(
                jobs.dds_products(spark, sources.dir, warehouse.root),
                "id",
                "product_price",
            )
        )
        history_df = jobs.dds_product_history(spark, sources.dir, warehouse.root)
    assert (
        snapshots[0] == snapshots[2] == snapshots[3]
        and len(snapshots[0]) == 1
        and not snapshots[1]
    )
    assert row_multiset(
        history_df, "product_price", "day(active_from)", "string(date(active_to))"
    ) == row_multiset(
        [(5, 1, "2022-01-03"), (6, 3, "2022-01-05"), (5, 9, "2099-12-31")]
    )


def test_late_corrections_preserve_published_name_and_recover_from_failure(
    spark, sources, warehouse
):
    sources.add_documents(
        make_user_document(1, "Ann"),
        make_restaurant_document(1, ("soup", 5)),
        *(order(f"o{day}", day) for day in (1, 2, 3, 4)),
    )
    sources.add(
        "bonus_outbox",
        [make_bonus_transaction(day, f"o{day}", "soup") for day in (1, 2, 3)],
    )
    published_rows = row_multiset(
        jobs.settlement_late_corrections(spark, sources.dir, warehouse.root)
    )

    sources.add_documents(
        order("o1", 1, "CANCELLED", updated="2022-05-01"),
        make_restaurant_document(2, ("soup", 5), name="Tavern"),
    )
    sources.add(
        "bonus_outbox",
        [
            make_bonus_transaction(8, "o2", "soup", "2022-05-01"),
            make_bonus_transaction(9, "o4", "soup", "2022-05-01"),
        ],
    )
    with fail_before_commit(report.CORRECTED_REPORT_TABLE):
        jobs.settlement_late_corrections(spark, sources.dir, warehouse.root)
    assert row_multiset(warehouse.read(report.CORRECTED_REPORT_TABLE)) == published_rows
    merged_df = jobs.settlement_late_corrections(spark, sources.dir, warehouse.root)
    assert row_multiset(
        merged_df,
        "day(settlement_date)",
        "restaurant_name",
        "restaurant_reward_sum",
        "merge_action",
    ) == row_multiset(
        [
            (1, "Inn", 65, "stale"),
            (2, "Inn", 130, "updated"),
            (3, "Inn", 65, "unchanged"),
            (4, "Tavern", 65, "inserted"),
        ]
    )


def test_canonical_json_preserves_content_and_references_first_equal_version(
    spark, data_dir
):
    rows_by_change_id = {
        row.change_id: row
        for row in jobs.documents_canonical_json(spark, data_dir).collect()
    }
    versions = (
        pq.read_table(f"{data_dir}/source_documents.parquet")
        .sort_by("change_id")
        .to_pylist()
    )
    assert len(rows_by_change_id) == len(versions)
    history_by_document: dict[tuple, list] = {}
    for version in versions:
        row, value = rows_by_change_id[version["change_id"]], json.loads(
            version["object_value"], parse_float=Decimal
        )
        history = history_by_document.setdefault(
            (row.collection_name, row.object_id), []
        )
        history.append((row.change_id, value))
        assert json.loads(row.canonical, parse_float=Decimal) == value
        assert list(json.loads(row.canonical)) == sorted(value)
        assert row.first_change_id == next(
            change_id for change_id, content in history if content == value
        )


def test_sale_is_compared_with_menu_price_as_of_order_time(spark, sources):
    menus = (
        make_restaurant_document(2, ("soup", 90), ("soup", 1)),
        make_restaurant_document(4, ("soup", 105)),
        make_restaurant_document(6),
    )
    sources.add_documents(
        *menus, *(order(f"o{day}", day, "CANCELLED") for day in (1, 3, 5, 7))
    )
    sources.add(
        "bonus_outbox",
        [make_bonus_transaction(day, f"o{day}", "soup") for day in (1, 3, 5, 7, 9)],
    )
    actual = row_multiset(
        jobs.sales_at_menu_price(spark, sources.dir),
        "event_id",
        "menu_price",
        "price_gap",
    )
    assert actual == row_multiset(
        [(1, None, None), (3, 90, 10), (5, 105, -5), (7, None, None)]
    )


def test_account_has_latest_balance_and_transaction_totals(spark, sources):
    payments = [{"bonus_payment": 1, "bonus_grant": 2.5}, {"bonus_grant": 4}]
    events = [
        ("user_balance", {"balance": 7}),
        ("user_balance", {"balance": 3}),
        ("user_balance", {}),
    ]
    events += [
        ("bonus_transaction", {"product_payments": payments}),
        ("bonus_transaction", {}),
    ]
    events += [("user_rank", {"rank_id": 2})]
    outbox = [
        (n, None, event_type, json.dumps({"user_id": "u", **payload}))
        for n, (event_type, payload) in enumerate(events)
    ]
    sources.add("bonus_outbox", outbox)
    assert row_multiset(jobs.bonus_user_accounts(spark, sources.dir)) == row_multiset(
        [("u", 3, 2, 2, Decimal("6.5"), 1)]
    )
