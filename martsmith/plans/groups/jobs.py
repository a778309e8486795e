"""Entry points for the group warehouse. Jobs read ``group_log`` from ``data_dir``; some also read ``geo_events``."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans import DEFAULT_RUN_DATE
from martsmith.plans.groups import membership, storage
from martsmith.plans.groups.vault import GroupVault
from martsmith.sources.raw import read_raw
from martsmith.sources.warehouse import Warehouse

DEFAULT_LOAD_TIME = datetime.combine(DEFAULT_RUN_DATE, time.min)


def group_vault_hubs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_dt: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the user and group hubs and return the union of their rows."""
    users, groups = GroupVault(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir), load_dt
    ).load_hubs()
    audit_columns = ("load_dt", "load_src")
    return groups.selectExpr(
        "'h_groups' AS hub",
        "hk_group_id AS hub_key",
        "group_id AS business_key",
        "registration_dt",
        *audit_columns,
    ).union(
        users.selectExpr("'h_users'", "hk_user_id", "user_id", "NULL", *audit_columns)
    )


def group_activity_link(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_dt: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the user-group link. Counts of rejected log rows are written to ``groups/left_out``."""
    return GroupVault(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir), load_dt
    ).load_link()


def group_auth_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_dt: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the link and its satellite of create, add and leave events, and return the satellite."""
    return GroupVault(
        _log(spark, data_dir), Warehouse(spark, warehouse_dir), load_dt
    ).load_history()


def group_log_tiered_layout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_RUN_DATE - timedelta(days=1),
) -> DataFrame:
    """Write the log partitioned by day, month or year depending on row age, and return the partition sizes."""
    table = storage.get_tiered_log_table(Warehouse(spark, warehouse_dir))
    storage.overwrite_tiered_log(table, _log(spark, data_dir), as_of)
    return storage.partition_sizes(table)


def group_files_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_dt: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Stage the CSV files in ``data_dir``, load all vault tables, and summarize each membership's history."""
    warehouse = Warehouse(spark, warehouse_dir)
    return GroupVault(
        storage.stage_log_files(data_dir, warehouse), warehouse, load_dt
    ).load_all()


def group_log_upkeep(
    spark: SparkSession, data_dir: str, warehouse_dir: str, as_of: date
) -> DataFrame:
    """Append a batch of new rows to the stored log, compact aged partitions, and return stats for all partitions.

    ``data_dir`` is used as the batch ID. If that batch is already loaded, the job only runs compaction.
    """
    table = storage.get_tiered_log_table(Warehouse(spark, warehouse_dir))
    return storage.append_and_compact(
        table, _log(spark, data_dir), data_dir.rstrip("/"), as_of
    )


def group_conversion(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Return the ratio of users who posted to users who were added, for the oldest groups."""
    return membership.oldest_groups_conversion(
        _log(spark, data_dir), read_raw(spark, data_dir, "geo_events"), groups
    )


def group_member_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's join-to-post conversion rate and mean time to first message."""
    return membership.member_conversion(
        _log(spark, data_dir), read_raw(spark, data_dir, "geo_events")
    )


def group_membership_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily joins, departures and member counts for each group."""
    return membership.daily_membership(_log(spark, data_dir))


def group_invite_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each member to the root of their invite chain."""
    return membership.invite_chains(_log(spark, data_dir))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "group_log")
