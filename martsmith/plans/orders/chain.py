"""The order pipeline: three streaming queries, each consuming the previous stage's messages.

    raw orders -> staging, enrichment -> enriched orders -> vault -> order reports -> counters

Each stage has its own checkpoint, and all writes are idempotent when a batch is replayed.
Only the raw orders need repartitioning: each task of a stage publishes its own part of the next stage's input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.parallel import run_concurrently
from martsmith.plans.orders import vault
from martsmith.plans.orders.counters import COUNTER_TABLES
from martsmith.plans.orders.enrichment import NEGATIVE_AMOUNT_CHECK, ReferenceCatalog
from martsmith.plans.orders.messages import (
    ENRICHED_ORDER_FORMAT,
    ORDER_REPORT_FORMAT,
    serialize_enriched_orders,
    serialize_order_reports,
)
from martsmith.plans.orders.staging import STAGING_TABLE, stage_batch
from martsmith.sources.warehouse import Warehouse
from martsmith.streaming.formats import load_or_quarantine
from martsmith.streaming.runner import (
    MicroBatch,
    StreamOptions,
    StreamingService,
    run_stream,
)
from martsmith.streaming.topics import FolderTopic, MessageSource, Topic

RAW_QUARANTINE = "orders/quarantine/raw_orders"


class OrderPipeline:
    """Streams orders from ``source`` into ``warehouse``. The two intermediate topics default to warehouse folders."""

    def __init__(
        self,
        source: MessageSource,
        catalog: ReferenceCatalog,
        warehouse: Warehouse,
        enriched_topic: Topic | None = None,
        reports_topic: Topic | None = None,
        pace: StreamOptions = StreamOptions(),
    ):
        self.source = source
        self.catalog = catalog
        self.warehouse = warehouse
        self.enriched = enriched_topic or FolderTopic(
            warehouse.path("topics/chain/enriched_orders")
        )
        self.reports = reports_topic or FolderTopic(
            warehouse.path("topics/chain/order_reports")
        )
        self.pace = pace

    def run(self) -> list[StreamingQuery]:
        """Process the available messages stage by stage, or start all three stages if a polling interval is set."""
        return list(self._started())

    @contextmanager
    def serving(self) -> Iterator[StreamingService]:
        """Run all three stages until the context exits. A restart resumes from their checkpoints."""
        if not self.pace.every:
            raise ValueError("a service needs a pace with a polling interval")
        with ExitStack() as stack:
            service = StreamingService([])
            for query in self._started():
                stack.callback(query.stop)
                service.streams.append(query)
            yield service

    def outcomes(self) -> DataFrame:
        """Return each raw message's outcome: ``accepted`` with its enriched names, or the rejection reason."""
        accepted = ORDER_REPORT_FORMAT.read(
            self.reports.read(self.warehouse.spark), already_spread=True
        ).selectExpr(
            "msg_offset",
            "'accepted' AS outcome",
            "username",
            "restaurant_name",
            "products.name AS product_names",
        )
        rejected = self.warehouse.read(RAW_QUARANTINE).selectExpr(
            "msg_offset", "reason AS outcome"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def sizes(self) -> DataFrame:
        """Compute the row count of each table and topic and the total of each counter in a single aggregation."""
        spark = self.warehouse.spark
        outputs = {
            "stg_order_events": self.warehouse.read(STAGING_TABLE),
            "enriched_orders": self.enriched.read(spark),
            "order_reports": self.reports.read(spark),
            **{
                table.name: table.read(self.warehouse)
                for table in (*vault.HUBS, *vault.LINKS, *vault.SATELLITES)
            },
        }
        counters = {
            counter.name: counter.read(self.warehouse) for counter in COUNTER_TABLES
        }
        tagged_outputs, placeholder_rows = [], []
        for index, (name, df) in enumerate((outputs | counters).items()):
            count_expr, default_count_expr = (
                ("order_cnt", "0L") if name in counters else ("NULL", "NULL")
            )
            tagged_outputs.append(
                df.selectExpr(f"{index}", f"'{name}'", "true", count_expr)
            )
            placeholder_rows.append(f"({index}, '{name}', false, {default_count_expr})")
        # Placeholder rows keep empty outputs in the report without affecting the counts.
        placeholders = spark.sql(f"VALUES {', '.join(placeholder_rows)}").toDF(
            "place", "target", "is_stored", "order_cnt"
        )
        agg_exprs = {
            "row_count": "count_if(is_stored)",
            "order_cnt_sum": "sum(order_cnt)",
        }
        sizes = aggregate_by(
            reduce(DataFrame.union, tagged_outputs, placeholders),
            ["place", "target"],
            **agg_exprs,
        )
        # The limit lets Spark sort the rows without a range shuffle.
        return sizes.orderBy("place").limit(len(tagged_outputs)).drop("place")

    def _started(self) -> Iterator[StreamingQuery]:
        stages = {
            "staging": (self.source, self._stage_and_enrich),
            "vault": (self.enriched, self._load_vault_and_report),
            "counters": (self.reports, self._count),
        }
        for name, (topic, process_batch) in stages.items():
            messages = topic.stream(self.warehouse.spark, self.pace)
            yield run_stream(
                messages, process_batch, self.warehouse, f"chain/{name}", self.pace
            )

    def _stage_and_enrich(self, batch: MicroBatch) -> None:
        def publish_enriched(orders: DataFrame) -> None:
            self.enriched.publish(serialize_enriched_orders(orders), batch.label)

        run_concurrently(
            batch.warehouse.spark,
            lambda: stage_batch(batch),
            lambda: load_or_quarantine(
                batch, self.catalog.check(batch.rows), RAW_QUARANTINE, publish_enriched
            ),
        )

    def _load_vault_and_report(self, batch: MicroBatch) -> None:
        def load_and_publish(orders: DataFrame) -> None:
            vault.load_vault(orders, batch.warehouse)
            self.reports.publish(
                serialize_order_reports(vault.order_reports(orders)), batch.label
            )

        enriched = ENRICHED_ORDER_FORMAT.read(batch.rows, already_spread=True)
        validated = with_columns(
            enriched, reason=f"coalesce(reason, {NEGATIVE_AMOUNT_CHECK})"
        )
        load_or_quarantine(
            batch, validated, "orders/quarantine/enriched_orders", load_and_publish
        )

    def _count(self, batch: MicroBatch) -> None:
        def update_counters(reports: DataFrame) -> None:
            run_concurrently(
                batch.warehouse.spark,
                *(partial(counter.add, reports, batch) for counter in COUNTER_TABLES),
            )

        load_or_quarantine(
            batch,
            ORDER_REPORT_FORMAT.read(batch.rows, already_spread=True),
            "orders/quarantine/order_reports",
            update_counters,
        )


def start_enriched_order_stream(
    source: MessageSource,
    catalog: ReferenceCatalog,
    warehouse: Warehouse,
    name: str,
    load_fn: Callable[[DataFrame, MicroBatch], None],
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Run a standalone stage that enriches each batch of raw messages and passes the valid orders to ``load_fn``."""

    def process_batch(batch: MicroBatch) -> None:
        load_or_quarantine(
            batch,
            catalog.check(batch.rows),
            f"orders/quarantine/{name}",
            lambda orders: load_fn(orders, batch),
        )

    return run_stream(
        source.stream(warehouse.spark, pace),
        process_batch,
        warehouse,
        f"orders/{name}",
        pace,
    )
