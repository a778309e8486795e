"""Incremental loads: read the rows past a saved watermark, write them, and advance the watermark."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.skew import lookup_join
from martsmith.sizing import collect_bounded, fits_single_task
from martsmith.sources.scratch import materialize
from martsmith.sources.table import Progress, Table

# Quantiles at which a backlog can be truncated. A cutoff's relative error is at most 1 / QUANTILE_ACCURACY.
CUTOFF_QUANTILES = (0.001, 0.01, 0.1)
QUANTILE_ACCURACY = 10_000

# Number of batch end positions a copy collects at a time. It replans after processing them.
PLANNED_ENDS = 10_000


@dataclass(frozen=True)
class Increment:
    """The rows not yet loaded into a table, and the progress to commit with them."""

    rows: DataFrame
    progress: Progress


def get_increment(
    table: Table, source_df: DataFrame, position_col: str
) -> Increment | None:
    """Return the source rows past the table's integer watermark for ``position_col``, or None if it is up to date.

    The upper bound is fixed at call time, so rows that arrive during the load are all left for the next one.
    """
    watermark = table.progress.get(position_col)
    pending_df = (
        source_df
        if watermark is None
        else source_df.where(f"{position_col} > {watermark}L")
    )
    (max_position,) = pending_df.selectExpr(f"max({position_col})").first()
    if max_position is None:
        return None if table.exists else Increment(source_df.limit(0), {})
    return Increment(
        pending_df.where(f"{position_col} <= {max_position}L"),
        {position_col: max_position},
    )


def compute_batch_ends(
    pending_df: DataFrame, feed_col: str, position_col: str, batch_limits: Sequence[int]
) -> DataFrame:
    """Compute each feed's batch boundaries, ordered by ``position_col``, for each of the ``batch_limits``.

    Returns the feed column, ``batch_limit``, a zero-based ``batch_no`` and ``batch_end``, the batch's last position.
    Rows with the same position stay in the same batch, so a batch can exceed its limit.
    """
    if min(batch_limits) < 1:
        raise ValueError("a batch must be allowed at least one row")
    positions = OrderedGroups.of(
        pending_df.select(feed_col, position_col),
        [feed_col],
        [position_col],
        copies="_rows",
    )
    limits_sql = ", ".join(map(str, sorted(set(batch_limits))))
    running_counts_df = with_columns(
        positions.with_sums(running={"_so_far": "_rows"}).rows,
        batch_limit=f"explode(array({limits_sql}))",
    )
    batched_df = with_columns(
        running_counts_df, batch_no="(_so_far - _rows) DIV batch_limit"
    )
    return aggregate_by(
        batched_df,
        [feed_col, "batch_limit", "batch_no"],
        batch_end=f"max({position_col})",
    )


def select_first_batches(
    pending_df: DataFrame, feed_col: str, position_col: str, batch_limits: Sequence[int]
) -> DataFrame:
    """Return the rows of each feed's first batch, once per limit, with ``batch_limit`` and ``batch_end``."""
    if not fits_single_task(pending_df):
        pending_df = materialize(
            _get_backlog_prefix(pending_df, feed_col, position_col, max(batch_limits)),
            "backlog",
        )
    batch_ends_df = (
        compute_batch_ends(pending_df, feed_col, position_col, batch_limits)
        .where("batch_no = 0")
        .drop("batch_no")
    )
    return lookup_join(pending_df, batch_ends_df, [feed_col]).where(
        f"{position_col} <= batch_end"
    )


class LoadState:
    """The watermark table: one row per ``feed`` with its saved ``position``, a SQL value stored as a string."""

    def __init__(self, table: Table):
        self._table = table
        self.positions: dict[str, str] = (
            dict(collect_bounded(table.read())) if table.exists else {}
        )

    def position_of(self, feed_col: Column) -> Column:
        """Look up the watermark of the feed named in ``feed_col``, or null if it has none."""
        watermark_map = F.create_map(
            *(F.lit(value) for entry in self.positions.items() for value in entry)
        )
        return F.try_element_at(watermark_map.cast("map<string,string>"), feed_col)

    def save(self, positions: Mapping[str, str]) -> None:
        merged = {**self.positions, **positions}
        arrow_table = pa.table(
            {"feed": list(merged), "position": list(merged.values())}
        )
        self._table.replace(self._table.spark.createDataFrame(arrow_table).coalesce(1))
        self.positions = merged


def copy_in_batches(
    source_df: DataFrame,
    state: LoadState,
    write_batch: Callable[[DataFrame], None],
    feed_col: str,
    position_col: str,
    start: Any,
    batch_rows: int | None = None,
) -> int:
    """Call ``write_batch`` on successive batches of the rows past each feed's watermark, until none remain.

    ``feed_col`` identifies a row's feed, and ``start`` is the initial watermark for a feed not yet copied.
    ``source_df`` may read files or a database table; position range filters are pushed down to it. A watermark is
    saved only after its batch is written, so delivery is at-least-once: a restart may replay the last batch.
    Returns the number of batches.
    """
    position_type = dict(source_df.dtypes)[position_col]

    def filter_by_bounds(
        df: DataFrame,
        operator: str,
        bounds: Mapping[str, str],
        default_bound: str | None,
    ) -> DataFrame:
        def build_predicate(bound: str) -> Column:
            return F.expr(
                f"{position_col} {operator} cast('{bound}' AS {position_type})"
            )

        predicate = (
            F.lit(False)
            if default_bound is None
            else ~F.col(feed_col).isin(*bounds) & build_predicate(default_bound)
        )
        for feed, bound in bounds.items():
            predicate |= (F.col(feed_col) == feed) & build_predicate(bound)
        return df.where(predicate)

    batch_count = 0
    while batches := _plan_batches(
        filter_by_bounds(source_df, ">", state.positions, str(start)),
        feed_col,
        position_col,
        batch_rows,
    ):
        for batch_ends in batches:
            write_batch(
                filter_by_bounds(
                    filter_by_bounds(source_df, ">", state.positions, str(start)),
                    "<=",
                    batch_ends,
                    None,
                )
            )
            state.save(batch_ends)
        batch_count += len(batches)
    return batch_count


def _get_backlog_prefix(
    pending_df: DataFrame, feed_col: str, position_col: str, min_rows: int
) -> DataFrame:
    """Return a prefix of each feed guaranteed to contain its first ``min_rows`` rows, without sorting the backlog."""
    cutoffs_expr = f"percentile_approx({position_col}, array{CUTOFF_QUANTILES}, {QUANTILE_ACCURACY})"
    when_clauses = " ".join(
        f"WHEN count(*) * {quantile - 2 / QUANTILE_ACCURACY}D >= {min_rows} THEN {cutoffs_expr}[{i}]"
        for i, quantile in enumerate(CUTOFF_QUANTILES)
    )
    bounds_df = aggregate_by(
        pending_df,
        [feed_col],
        _bound=f"CASE {when_clauses} ELSE max({position_col}) END",
    )
    return (
        lookup_join(pending_df, materialize(bounds_df, "bounds"), [feed_col])
        .where(f"{position_col} <= _bound")
        .drop("_bound")
    )


def _plan_batches(
    pending_df: DataFrame, feed_col: str, position_col: str, batch_rows: int | None
) -> list[dict[str, str]]:
    """Return the next batches in order, each as a mapping from feed to end position."""
    if batch_rows is None:
        batch_ends_df = aggregate_by(
            pending_df, [feed_col], batch_no="0", batch_end=f"max({position_col})"
        )
    else:
        batch_ends_df = compute_batch_ends(
            pending_df, feed_col, position_col, [batch_rows]
        )
    batches: dict[int, dict[str, str]] = {}
    page_df = (
        batch_ends_df.selectExpr("batch_no", feed_col, "cast(batch_end AS string)")
        .orderBy("batch_no", feed_col)
        .limit(PLANNED_ENDS)
    )
    for batch_no, feed, batch_end in page_df.collect():
        batches.setdefault(batch_no, {})[feed] = batch_end
    return list(batches.values())
