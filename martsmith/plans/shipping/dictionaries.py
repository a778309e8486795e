"""The three dimension tables extracted from the log: countries, transfers and vendor agreements.

A dimension row is identified by its name and rates, so a rate change adds a row and never duplicates a shipment
in a join. Keys are hashes of those attributes, so they can be computed from a shipment row without a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from martsmith.functions.keys import hash_key
from martsmith.functions.text import split_colon_fields, parse_number
from martsmith.operators.columns import with_columns, with_column_once, aggregate_by
from martsmith.parallel import run_concurrently
from martsmith.sources.scratch import materialize, materialize_if_needed
from martsmith.sources.warehouse import Warehouse

COUNTRY_RATES_TABLE = "shipping/country_rates"
TRANSFERS_TABLE = "shipping/transfers"
AGREEMENTS_TABLE = "shipping/agreements"

COUNTRY_COLUMNS = ("shipping_country", "shipping_country_base_rate")
TRANSFER_COLUMNS = (
    "transfer.transfer_type",
    "transfer.transfer_model",
    "shipping_transfer_rate",
)

COUNTRY_KEY = f"{hash_key('country', *COUNTRY_COLUMNS)} AS shipping_country_id"
TRANSFER_KEY = f"{hash_key('transfer', *TRANSFER_COLUMNS)} AS transfer_type_id"
AGREEMENT_KEY = f"{hash_key('agreement', 'agreement')} AS agreement_terms_id"


@dataclass(frozen=True)
class DelimitedColumn:
    """A log ``column`` containing typed, colon-delimited ``fields``."""

    name: str
    column: str
    fields: Mapping[str, str]

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse the fields into the struct column ``name``, which is null if any field is missing or fails to cast."""
        field_exprs = {
            field: (
                f"_fields[{i}]"
                if data_type == "string"
                else parse_number(f"_fields[{i}]", data_type)
            )
            for i, (field, data_type) in enumerate(self.fields.items())
        }
        split_df = with_columns(
            df, _fields=split_colon_fields(self.column, len(field_exprs))
        )
        typed_df = with_columns(
            split_df,
            _typed=f"struct({', '.join(f'{expr} AS {field}' for field, expr in field_exprs.items())})",
        )
        all_not_null = " AND ".join(
            f"_typed.{field} IS NOT NULL" for field in field_exprs
        )
        return with_column_once(
            typed_df, self.name, f"if({all_not_null}, _typed, NULL)"
        ).drop("_fields", "_typed")

    def spellings(self, log: DataFrame, *extra_columns: str) -> DataFrame:
        """Parse the distinct descriptions and count their ``log_rows``, summing that column if ``log`` already has it."""
        count_expr = "sum(log_rows)" if "log_rows" in log.columns else "count(*)"
        distinct_df = aggregate_by(
            log, [self.column, *extra_columns], log_rows=count_expr
        )
        return materialize_if_needed(self.parse(distinct_df), f"{self.name}-spellings")

    def unusable(self, descriptions: DataFrame) -> DataFrame:
        return descriptions.where(f"{self.name} IS NULL").drop(self.name)


TRANSFER_DESCRIPTION = DelimitedColumn(
    "transfer",
    "shipping_transfer_description",
    {"transfer_type": "string", "transfer_model": "string"},
)
AGREEMENT_DESCRIPTION = DelimitedColumn(
    "agreement",
    "vendor_agreement_description",
    {
        "agreementid": "bigint",
        "agreement_number": "string",
        "agreement_rate": "decimal(14,3)",
        "agreement_commission": "decimal(14,3)",
    },
)


def load_all(log: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the three dimension tables in one pass over the log."""
    source_columns = [
        *COUNTRY_COLUMNS,
        TRANSFER_DESCRIPTION.column,
        "shipping_transfer_rate",
        AGREEMENT_DESCRIPTION.column,
    ]
    terms = materialize(aggregate_by(log, source_columns, log_rows="count(*)"), "terms")
    load_tasks = (
        partial(loader, terms, warehouse)
        for loader in (load_countries, load_transfers, load_agreements)
    )
    run_concurrently(warehouse.spark, *load_tasks)


def load_countries(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the dimension table of destination countries and their base rates."""
    countries = (
        log.where("shipping_country IS NOT NULL").select(*COUNTRY_COLUMNS).distinct()
    )
    return warehouse.refresh(
        COUNTRY_RATES_TABLE, countries.selectExpr(COUNTRY_KEY, *COUNTRY_COLUMNS)
    )


def load_transfers(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the dimension table of delivery types, models and rates; quarantine invalid descriptions."""
    descriptions = TRANSFER_DESCRIPTION.spellings(log, "shipping_transfer_rate")
    transfers = (
        descriptions.where("transfer IS NOT NULL")
        .selectExpr(TRANSFER_KEY, *TRANSFER_COLUMNS)
        .distinct()
    )
    return warehouse.refresh_all(
        {
            TRANSFERS_TABLE: transfers,
            f"{TRANSFERS_TABLE}_rejects": TRANSFER_DESCRIPTION.unusable(descriptions),
        }
    )[TRANSFERS_TABLE]


def load_agreements(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the dimension table of agreements.

    Invalid descriptions are quarantined, and ids with multiple sets of terms are listed in a conflicts table.
    """
    descriptions = AGREEMENT_DESCRIPTION.spellings(log)
    agreements = (
        descriptions.where("agreement IS NOT NULL")
        .selectExpr(AGREEMENT_KEY, "agreement.*")
        .distinct()
    )
    conflicts = aggregate_by(
        agreements, ["agreementid"], sets_of_terms="count(*)"
    ).where("sets_of_terms > 1")
    tables = {
        AGREEMENTS_TABLE: agreements,
        f"{AGREEMENTS_TABLE}_rejects": AGREEMENT_DESCRIPTION.unusable(descriptions),
        f"{AGREEMENTS_TABLE}_conflicts": conflicts,
    }
    return warehouse.refresh_all(tables)[AGREEMENTS_TABLE]
