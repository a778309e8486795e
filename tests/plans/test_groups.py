from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martsmith.plans.groups import jobs, sql, storage
from tests.building import SourceTables, ts, row_multiset
from tests.comparison import assert_matches_sql, assert_one_to_one


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.group_log_tiered_layout, sql.GROUP_LOG_TIERED_LAYOUT),
        (jobs.group_conversion, sql.GROUP_CONVERSION),
        (jobs.group_member_conversion, sql.GROUP_MEMBER_CONVERSION),
        (jobs.group_membership_daily, sql.GROUP_MEMBERSHIP_DAILY),
        (jobs.group_invite_chains, sql.GROUP_INVITE_CHAINS),
    ],
)
def test_job_matches_sql(spark, any_data_dir, job, statement):
    assert_matches_sql(job(spark, any_data_dir), any_data_dir, statement)


def test_vault_tables_match_sql_with_consistent_hash_keys_across_runs(
    spark, any_data_dir
):
    hubs = jobs.group_vault_hubs(spark, any_data_dir)
    link = jobs.group_activity_link(spark, any_data_dir)
    history = jobs.group_auth_history(spark, any_data_dir)
    assert_matches_sql(hubs, any_data_dir, sql.GROUP_VAULT_HUBS, ("hub_key",))
    assert_matches_sql(
        link, any_data_dir, sql.GROUP_ACTIVITY_LINK, tuple(link.columns[:3])
    )
    assert_matches_sql(
        history, any_data_dir, sql.GROUP_AUTH_HISTORY, ("hk_l_user_group_activity",)
    )
    assert_one_to_one(link, "hk_l_user_group_activity", "user_id", "group_id")
    assert_one_to_one(hubs, "hub_key", "hub", "business_key")
    key_columns = ("hk_l_user_group_activity", "user_id", "group_id")
    assert set(row_multiset(history, *key_columns)) == set(
        row_multiset(link, *key_columns)
    )
    linked_keys = row_multiset(link, "hk_user_id", "user_id") + row_multiset(
        link, "hk_group_id", "group_id"
    )
    assert set(linked_keys) <= set(row_multiset(hubs, "hub_key", "business_key"))


def test_vault_is_partitioned_by_load_date_and_counts_excluded_rows(
    spark, sources, warehouse
):
    valid_rows = [(1, 2, None, "create", None), (2, 1, None, "create", None)]
    unmatched_rows = [
        (1, None, None, "add", None),
        (3, 5, None, "add", None),
        (None, None, None, "create", None),
    ]
    sources.add("group_log", valid_rows + unmatched_rows)
    for day in ("2022-06-01", "2022-06-02"):
        assert (
            jobs.group_auth_history(
                spark, sources.dir, warehouse.root, ts(f"{day} 08:00")
            ).count()
            == 2
        )
    assert row_multiset(warehouse.read("groups/left_out")) == row_multiset(
        [("unknown_group", 2), ("unknown_user", 1)]
    )
    assert [
        partition.name
        for partition in Path(warehouse.path("groups/s_auth_history")).glob("*=*")
    ] == ["load_date=2022-06-02"]


def test_staging_quarantines_malformed_lines_and_overwrites_previous_load(
    warehouse, tmp_path
):
    # The malformed line is synthetic test data.
    lines = ["group_id,user_id,user_id_from,event,datetime", ",,,,", "x,2,,add,"]
    lines += ["1,2,, Add ,2022-01-01 10:00:00"] * 2
    (tmp_path / "log.csv").write_text("\n".join(lines))
    for _ in range(2):
        staged = storage.stage_log_files(str(tmp_path / "log.csv"), warehouse)
        assert row_multiset(staged, "group_id", "event", "event_date") == {
            (1, " Add ", date(2022, 1, 1)): 2,
            (None,) * 3: 1,
        }
    assert row_multiset(warehouse.read("groups/stg_log_rejects")) == row_multiset(
        [("x,2,,add,",)]
    )


def test_compaction_matches_fresh_load_and_rewrites_only_aged_partitions(
    spark, sources, warehouse
):
    days = [
        "2020-07-01",
        "2021-01-05",
        "2021-11-30",
        "2022-02-28",
        "2022-03-01",
        "2022-03-31",
        "2022-11-01",
    ]
    members = [(2, 1), (1, 2), (1, 1)]
    log = [
        (*member, None, "add", day and ts(day))
        for day in (*days, None)
        for member in members
    ]
    sources.add("group_log", log * 2)
    jobs.group_log_tiered_layout(spark, sources.dir, warehouse.root)
    table = storage.get_tiered_log_table(warehouse)
    files_before = set(table.read().inputFiles())

    storage.compact_aged_partitions(table, date(2023, 1, 15))
    expected_layout = jobs.group_log_tiered_layout(
        spark, sources.dir, as_of=date(2023, 1, 15)
    )
    assert row_multiset(storage.partition_sizes(table)) == row_multiset(expected_layout)
    assert len(files_before & set(table.read().inputFiles())) == 4
    for file in Path(warehouse.root).rglob("part-*.parquet"):
        keys = [
            (row["group_id"], row["user_id"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_membership_counts_only_state_changes_and_orders_leave_last_on_ties(
    spark, sources
):
    first_ts = ts("2022-01-01 10:00")
    second_ts = ts("2022-01-02 10:00")
    events = [
        (1, "create", first_ts),
        (1, "add", second_ts),
        (2, "leave", first_ts),
        (3, "leave", second_ts),
        (3, "add", second_ts),
    ]
    sources.add(
        "group_log", [(9, user, None, event, time) for user, event, time in events * 2]
    )
    metrics = row_multiset(
        jobs.group_membership_daily(spark, sources.dir),
        "day(day)",
        "joins",
        "departures",
        "members",
    )
    assert metrics == row_multiset([(1, 1, 0, 1), (2, 1, 1, 1)])


def test_conversion_distinguishes_no_messages_from_only_anonymous_messages(
    spark, sources
):
    created_at = ts("2022-01-01")
    log = [(group, 1, None, "create", created_at) for group in (1, 2, 3)]
    sources.add(
        "group_log",
        log
        + [
            (1, 5, None, "add", None),
            (2, 5, None, "add", None),
            (3, None, None, "add", None),
        ],
    )
    sources.add(
        "geo_events",
        [
            {
                "event": {"message_group": 2},
                "event_type": "message",
                "date": created_at.date(),
            }
        ],
    )
    assert row_multiset(
        jobs.group_conversion(spark, sources.dir), "group_id", "group_conversion"
    ) == row_multiset([(1, None), (2, 0.0)])


def test_maintenance_appends_batch_idempotently_and_compacts_aged_partitions(
    spark, tmp_path, warehouse
):
    def run_maintenance(batch: SourceTables, as_of: date):
        report = jobs.group_log_upkeep(spark, batch.dir, warehouse.root, as_of)
        return row_multiset(report, "tier", "row_count", "old_partitions", "action")

    old_batch = SourceTables(tmp_path / "old")
    new_batch = SourceTables(tmp_path / "new")
    old_batch.add(
        "group_log",
        [
            (1, 1, None, "add", day and ts(day))
            for day in ("2021-12-01", "2021-12-02", None)
        ],
    )
    new_batch.add("group_log", [(1, 2, None, "add", ts("2022-05-01"))])
    run_maintenance(old_batch, date(2021, 12, 31))
    expected = [
        ("month", 2, 2, "merged"),
        ("undated", 1, 1, "kept"),
        ("day", 1, 0, "new"),
    ]
    assert run_maintenance(new_batch, date(2022, 5, 31)) == row_multiset(expected)
    version = storage.get_tiered_log_table(warehouse).version
    assert {row[-1] for row in run_maintenance(new_batch, date(2022, 5, 31))} == {
        "kept"
    }
    assert storage.get_tiered_log_table(warehouse).version == version


def test_file_load_through_staging_into_vault_is_idempotent(spark, tmp_path, warehouse):
    # The truncated line is synthetic test data.
    lines = [
        "header",
        "1,7,,create,2022-01-01 10:00:00",
        "1,8,7,add,",
        "1,8,,leave,2022-01-03 10:00:00",
    ]
    lines += ["2,8,,add,", "1,"]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    for _ in range(2):
        histories = jobs.group_files_load(
            spark, str(tmp_path / "log.csv"), warehouse.root
        )
    first_ts = ts("2022-01-01 10:00")
    last_ts = ts("2022-01-03 10:00")
    assert row_multiset(histories) == row_multiset(
        [(7, 1, 1, 1, 0, 0, first_ts, first_ts), (8, 1, 2, 0, 1, 1, last_ts, last_ts)]
    )
    assert warehouse.read("groups/stg_log_rejects").count() == 1
    assert row_multiset(warehouse.read("groups/left_out")) == row_multiset(
        [("unknown_group", 1), ("unknown_user", 0)]
    )


def test_member_converts_on_first_message_at_or_after_joining(spark, sources):
    joins = [
        (1, 7, "10:00"),
        (1, 7, "15:00"),
        (1, 8, "10:00"),
        (1, 9, "10:00"),
        (1, 6, "10:00"),
        (2, 7, "10:00"),
    ]
    messages = [
        (7, "09:00"),
        (7, "13:00"),
        (7, "20:00"),
        (8, "10:00"),
        (9, "09:59"),
        (5, "12:00"),
    ]
    sources.add(
        "group_log",
        [
            (group, user, None, "add", ts(f"2022-01-01 {time}"))
            for group, user, time in joins
        ],
    )
    events = [
        {
            "message_from": user,
            "message_group": 1,
            "message_ts": ts(f"2022-01-01 {time}"),
        }
        for user, time in messages
    ]
    sources.add(
        "geo_events", [{"event": event, "event_type": "message"} for event in events]
    )
    assert row_multiset(
        jobs.group_member_conversion(spark, sources.dir)
    ) == row_multiset([(1, 4, 2, 0.5, 1.5), (2, 1, 0, 0, None)])
