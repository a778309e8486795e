"""Migration from the flat log to five normalised tables, and the data mart built on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martsmith.functions.times import whole_days_between
from martsmith.operators.audit import (
    count_foreign_key_violations,
    count_duplicate_keys,
    enforce_constraints,
)
from martsmith.operators.columns import with_columns
from martsmith.operators.skew import lookup_join
from martsmith.parallel import run_concurrently
from martsmith.plans.shipping import dictionaries
from martsmith.plans.shipping.shipments import (
    REJECT_REASON_EXPR,
    END_TIME_COLUMN,
    START_TIME_COLUMN,
    TERMS_COLUMNS,
    build_shipments_with_terms,
)
from martsmith.sources.scratch import materialize
from martsmith.sources.warehouse import Warehouse

INFO_TABLE = "shipping/info"
STATUS_TABLE = "shipping/status"
STATUS_COLUMNS = ("shippingid", "status", "state", START_TIME_COLUMN, END_TIME_COLUMN)


@dataclass(frozen=True)
class ShippingTables:
    """The normalised shipping tables stored in the warehouse."""

    countries: DataFrame
    transfers: DataFrame
    agreements: DataFrame
    info: DataFrame
    status: DataFrame

    @classmethod
    def migrate(cls, log: DataFrame, warehouse: Warehouse) -> ShippingTables:
        """Overwrite all five tables from the log, provided that their key constraints are satisfied."""
        with warehouse.edition() as snapshot:
            run_concurrently(
                snapshot.spark,
                lambda: dictionaries.load_all(log, snapshot),
                lambda: _load_facts(log, snapshot),
            )
            cls.stored_in(snapshot).check()
        return cls.stored_in(snapshot)

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> ShippingTables:
        table_names = (
            dictionaries.COUNTRY_RATES_TABLE,
            dictionaries.TRANSFERS_TABLE,
            dictionaries.AGREEMENTS_TABLE,
            INFO_TABLE,
            STATUS_TABLE,
        )
        return cls(*map(warehouse.read, table_names))

    def check(self) -> None:
        """Raise if any primary key or foreign key constraint is violated."""
        parent_tables = {**self._dictionaries, "shippingid": self.status}
        duplicate_counts = count_duplicate_keys(
            "repeated shipment", self.info, ["shippingid"]
        )
        enforce_constraints(
            [duplicate_counts, count_foreign_key_violations(self.info, parent_tables)]
        )

    def described(self, *join_keys: str) -> DataFrame:
        """Left-join shipments to the dimension tables referenced by ``join_keys``."""
        df = self.info
        for key in join_keys:
            df = lookup_join(
                df, self._dictionaries[key].drop("agreementid"), [key], "left"
            )
        return df

    def datamart(self, days_if_on_time: int | None = None) -> DataFrame:
        """Compute duration, delay, tax and profit per shipment. The delay is ``days_if_on_time`` unless it was late."""
        is_late = f"{END_TIME_COLUMN} > shipping_plan_datetime"
        days_late = whole_days_between("shipping_plan_datetime", END_TIME_COLUMN)
        default_delay = "NULL" if days_if_on_time is None else days_if_on_time
        joined_df = self.described(*self._dictionaries).join(self.status, "shippingid")
        return joined_df.selectExpr(
            "shippingid",
            "vendorid",
            "transfer_type",
            f"{whole_days_between(START_TIME_COLUMN, END_TIME_COLUMN)} AS full_day_at_shipping",
            f"if({is_late}, 1, 0) AS is_delay",
            "if(status = 'finished', 1, 0) AS is_shipping_finish",
            f"if({is_late}, {days_late}, {default_delay}) AS delay_day_at_shipping",
            "payment_amount",
            "payment_amount * (shipping_country_base_rate + agreement_rate + shipping_transfer_rate) AS vat",
            "payment_amount * agreement_commission AS profit",
        )

    @property
    def _dictionaries(self) -> dict[str, DataFrame]:
        return {
            "shipping_country_id": self.countries,
            "transfer_type_id": self.transfers,
            "agreement_terms_id": self.agreements,
        }


def _load_facts(log: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the shipment info, status and rejects tables in one pass over the log."""
    shipments = materialize(
        with_columns(build_shipments_with_terms(log), defect=REJECT_REASON_EXPR),
        "shipments",
    )
    info_df = shipments.where("defect IS NULL").selectExpr(
        "shippingid",
        "vendorid",
        "payment_amount",
        "shipping_plan_datetime",
        "agreement.agreementid",
        dictionaries.AGREEMENT_KEY,
        dictionaries.COUNTRY_KEY,
        dictionaries.TRANSFER_KEY,
    )
    rejected_df = shipments.where("defect IS NOT NULL").select(
        "shippingid", "defect", "last_id", *TERMS_COLUMNS
    )
    return warehouse.refresh_all(
        {
            INFO_TABLE: info_df,
            STATUS_TABLE: shipments.select(*STATUS_COLUMNS),
            f"{INFO_TABLE}_rejects": rejected_df,
        }
    )
