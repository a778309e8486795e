"""Read and parse the courier service's paginated responses. Pages overlap, so a record's last occurrence is kept."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.json_fields import with_parsed_json
from martsmith.operators.latest import latest_per_key
from martsmith.sizing import ensure_min_parallelism
from martsmith.sources.raw import SCHEMAS
from martsmith.sources.warehouse import Warehouse

POSITION_COLUMNS = ("page_no", "position")


@dataclass(frozen=True)
class EndpointSpec:
    """An ``endpoint`` whose pages are JSON arrays of records. Valid records have non-null ``key`` and ``other_ids``."""

    endpoint: str
    fields: str
    key: str
    other_ids: tuple[str, ...] = ()

    def parse(self, pages: DataFrame) -> DataFrame:
        """Parse this endpoint's pages into ``records``. Malformed pages get null and keep their raw text in ``body``."""
        endpoint_pages = ensure_min_parallelism(
            pages.where(f"endpoint = '{self.endpoint}'")
        )
        parsed_pages = with_parsed_json(
            endpoint_pages, "body", f"array<struct<{self.fields}>>", "records"
        )
        return parsed_pages.selectExpr(
            "page_no",
            "page_offset",
            "records",
            "if(records IS NULL, body, NULL) AS body",
        )

    def stage(self, pages: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite and return the staging table of parsed pages."""
        return warehouse.refresh(f"couriers/stg_{self.endpoint}", self.parse(pages))

    def last_records(self, parsed_pages: DataFrame) -> DataFrame:
        """Return the latest record for each key, ignoring records with a missing id."""
        return latest_per_key(
            _explode_records(parsed_pages).where(self._identified),
            [self.key],
            POSITION_COLUMNS,
        ).drop(*POSITION_COLUMNS)

    def set_aside(self, parsed_pages: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite and return the rejects table of malformed pages and records with a missing id."""
        malformed_pages = parsed_pages.where("records IS NULL").selectExpr(
            "page_no",
            "cast(NULL AS int) AS position",
            "'unreadable_page' AS reason",
            "body AS content",
        )
        invalid_records = _explode_records(parsed_pages).where(
            f"NOT ({self._identified})"
        )
        content_expr = f"to_json(struct({', '.join(name for name in invalid_records.columns if name not in POSITION_COLUMNS)}))"
        rejects = malformed_pages.union(
            invalid_records.selectExpr(*POSITION_COLUMNS, "'missing_id'", content_expr)
        )
        return warehouse.refresh(f"couriers/stg_{self.endpoint}_rejects", rejects)

    @property
    def _identified(self) -> str:
        return " AND ".join(
            f"{name} IS NOT NULL" for name in (self.key, *self.other_ids)
        )


COURIERS = EndpointSpec("couriers", "_id: string, name: string", key="_id")
DELIVERIES = EndpointSpec(
    "deliveries",
    """delivery_id: string, order_id: string, courier_id: string, address: string, order_ts: timestamp_ntz,
    delivery_ts: timestamp_ntz, rate: int, sum: decimal(14,2), tip_sum: decimal(14,2)""",
    key="delivery_id",
    other_ids=("order_id", "courier_id"),
)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read pages stored one per file, as ``<endpoint>/<page_no>-<page_offset>.json``."""
    filename_pattern = r"r'^(\d+)-(\d+)\.json$'"
    return spark.read.text(f"{path}/*/*.json", wholetext=True).selectExpr(
        f"cast(regexp_extract(_metadata.file_name, {filename_pattern}, 1) AS bigint) AS page_no",
        "split_part(_metadata.file_path, '/', -2) AS endpoint",
        f"cast(regexp_extract(_metadata.file_name, {filename_pattern}, 2) AS bigint) AS page_offset",
        "value AS body",
    )


def read_page_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from JSON Lines files: one page per line, with its raw text in ``body``."""
    return spark.read.schema(SCHEMAS["courier_pages"]).json(path, mode="FAILFAST")


def _explode_records(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.selectExpr(
        "page_no", "posexplode(records) AS (position, record)"
    ).select(*POSITION_COLUMNS, "record.*")
