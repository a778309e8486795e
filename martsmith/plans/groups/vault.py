"""Data Vault for group activity: user and group hubs, the link between them, and its history satellite.

Hash keys are computed from business keys, so no joins are needed to look them up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from martsmith.functions.keys import hash_key, pair_key
from martsmith.functions.times import timestamp_literal
from martsmith.operators.audit import (
    count_foreign_key_violations,
    count_violations,
    enforce_constraints,
)
from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.skew import lookup_join
from martsmith.parallel import run_concurrently
from martsmith.sources.layout import TableLayout
from martsmith.sources.warehouse import Warehouse

USER_HUB = "groups/h_users"
GROUP_HUB = "groups/h_groups"
LINK = "groups/l_user_group_activity"
HISTORY = "groups/s_auth_history"

LOAD_SOURCE = "S3"
LOAD_DATE_LAYOUT = TableLayout(partition_by=["load_date"], regroup=False)
LINK_KEY = "hk_l_user_group_activity"

USER_KEY = f"{hash_key('user', 'user_id')} AS hk_user_id"
GROUP_KEY = f"{hash_key('group', 'group_id')} AS hk_group_id"
PAIR_KEY = f"{pair_key('user_id', 'group_id')} AS {LINK_KEY}"


def created_groups(group_log: DataFrame) -> DataFrame:
    """Return the groups that have a ``create`` event, with the earliest one's timestamp as ``registration_dt``."""
    create_events = group_log.where("event = 'create' AND group_id IS NOT NULL")
    return aggregate_by(create_events, ["group_id"], registration_dt="min(datetime)")


class GroupVault:
    """A full load of the vault from ``group_log``, with ``load_dt`` and ``load_src`` as audit columns."""

    def __init__(
        self,
        group_log: DataFrame,
        warehouse: Warehouse,
        load_dt: datetime,
        load_src: str = LOAD_SOURCE,
    ):
        self._log = group_log
        self._warehouse = warehouse
        self._stamp = {
            "load_dt": timestamp_literal(load_dt),
            "load_src": f"'{load_src}'",
        }

    def load_hubs(self) -> tuple[DataFrame, DataFrame]:
        """Overwrite and return the user and group hubs."""
        with self._warehouse.edition() as snapshot:
            run_concurrently(
                snapshot.spark,
                lambda: self._store_user_hub(snapshot),
                lambda: self._store_group_hub(snapshot),
            )
        return _read_table(snapshot, USER_HUB), _read_table(snapshot, GROUP_HUB)

    def load_link(self) -> DataFrame:
        """Overwrite and return the link, which has one row per user-group pair with activity."""
        return _read_table(self._load(LINK), LINK)

    def load_history(self) -> DataFrame:
        """Overwrite the link and its satellite. Return the satellite, which has one row per valid log row."""
        return _read_table(self._load(LINK, HISTORY), HISTORY)

    def load_all(self) -> DataFrame:
        """Overwrite all vault tables and summarize the stored history of each user-group pair."""
        snapshot = self._load(USER_HUB, LINK, HISTORY)
        count_exprs = {
            f"{event_type}s": f"count_if(event = '{event_type}')"
            for event_type in ("create", "add", "leave")
        }
        time_range_exprs = {
            "first_event_dt": "min(event_dt)",
            "last_event_dt": "max(event_dt)",
        }
        history_summary = aggregate_by(
            _read_table(snapshot, HISTORY),
            [LINK_KEY],
            history_rows="count(*)",
            **count_exprs,
            **time_range_exprs,
        )
        memberships = link = _read_table(snapshot, LINK).select(
            LINK_KEY, "hk_user_id", "hk_group_id"
        )
        for hub, key in ((USER_HUB, "user_id"), (GROUP_HUB, "group_id")):
            memberships = lookup_join(
                memberships,
                _read_table(snapshot, hub).select(f"hk_{key}", key),
                [f"hk_{key}"],
                counted_in=link,
            )
        return memberships.join(history_summary, LINK_KEY).select(
            "user_id", "group_id", *history_summary.columns[1:]
        )

    def _load(self, *table_names: str) -> Warehouse:
        """Write the group hub and ``table_names``, and publish them if the satellite-to-link foreign key check passes."""
        with self._warehouse.edition() as snapshot:
            known_groups = self._store_group_hub(snapshot).selectExpr(
                "group_id", "true AS group_known"
            )
            flagged_events = lookup_join(self._log, known_groups, ["group_id"], "left")
            valid_events = flagged_events.where("group_known AND user_id IS NOT NULL")
            reject_conditions = {
                "unknown_group": "group_known IS NULL",
                "unknown_user": "group_known AND user_id IS NULL",
            }
            reject_counts = count_violations(flagged_events, reject_conditions).toDF(
                "reason", "log_rows"
            )
            link_rows = (
                valid_events.select("user_id", "group_id")
                .distinct()
                .selectExpr(PAIR_KEY, USER_KEY, GROUP_KEY, "*")
            )
            satellite_rows = valid_events.selectExpr(
                PAIR_KEY,
                "user_id",
                "group_id",
                "user_id_from",
                "event",
                "datetime AS event_dt",
            )

            writers = {
                USER_HUB: lambda: self._store_user_hub(snapshot),
                LINK: lambda: self._store(snapshot, LINK, link_rows),
                HISTORY: lambda: self._store(snapshot, HISTORY, satellite_rows),
            }
            run_concurrently(
                snapshot.spark,
                lambda: snapshot.refresh("groups/left_out", reject_counts),
                *map(writers.get, table_names),
            )
            history = (
                snapshot.read(HISTORY)
                if HISTORY in table_names
                else satellite_rows.limit(0)
            )
            enforce_constraints(
                [count_foreign_key_violations(history, {LINK_KEY: snapshot.read(LINK)})]
            )
        return snapshot

    def _store_user_hub(self, snapshot: Warehouse) -> DataFrame:
        return self._store(
            snapshot,
            USER_HUB,
            self._log.select("user_id").dropna().distinct().selectExpr(USER_KEY, "*"),
        )

    def _store_group_hub(self, snapshot: Warehouse) -> DataFrame:
        return self._store(
            snapshot, GROUP_HUB, created_groups(self._log).selectExpr(GROUP_KEY, "*")
        )

    def _store(self, snapshot: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
        with_audit_columns = with_columns(
            with_columns(df, **self._stamp), load_date="cast(load_dt AS date)"
        )
        return snapshot.refresh(table_name, with_audit_columns, LOAD_DATE_LAYOUT)


def _read_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    return warehouse.read(table_name).drop("load_date")
