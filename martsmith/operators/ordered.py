"""``lag``, ``lead``, forward fills and running sums over groups of any size.

A window function reads its whole partition in one task. Groups that are too large for that are
range-partitioned into consecutive slices. Windows run within each slice, and one summary row per slice
carries the boundary state (the adjacent value, the running sum) between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from martsmith.operators.columns import with_columns, aggregate_by
from martsmith.operators.skew import find_hot_keys, null_safe_broadcast_join
from martsmith.sources.scratch import materialize

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, nulls first. The order must have no ties.

    ``whole`` holds the groups that fit in one task and ``sliced`` the range-partitioned ones; either may be None.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        copies: str | None = None,
        counted_in: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group by high-cardinality keys, range-partitioning only the hot ones.

        If ``copies`` is set, rows are deduplicated first and a column of that name holds their occurrence count.
        ``counted_in`` is a cheaper DataFrame with the same keys, used for hot key detection.
        """

        def deduplicate(subset_df: DataFrame) -> DataFrame:
            return (
                aggregate_by(subset_df, subset_df.columns, **{copies: "count(*)"})
                if copies
                else subset_df
            )

        hot_keys = find_hot_keys(df if counted_in is None else counted_in, keys)
        if hot_keys is None:
            return cls(keys, order, deduplicate(df.repartition(*keys)), None)
        non_skewed_df = deduplicate(
            null_safe_broadcast_join(df, hot_keys, keys, "left_anti").repartition(*keys)
        )
        return cls(
            keys,
            order,
            non_skewed_df,
            _slice(
                deduplicate(null_safe_broadcast_join(df, hot_keys, keys, "left_semi")),
                keys,
                order,
            ),
        )

    @classmethod
    def few(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition a small, fixed number of groups, or one global group if ``keys`` is empty."""
        if not keys:
            df = with_columns(df, _everything="0")
            keys = ["_everything"]
        return cls(keys, order, None, _slice(df, keys, order))

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        sliced_df = self.sliced.drop("_slice", "_everything")
        return sliced_df if self.whole is None else self.whole.unionByName(sliced_df)

    def where(self, condition: str) -> OrderedGroups:
        """Filter rows by ``condition``; later steps see only the matching rows."""
        return self._map(lambda df: df.where(condition), lambda df: df.where(condition))

    def with_neighbours(
        self,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> OrderedGroups:
        """Add ``lag`` columns for ``previous`` and ``lead`` columns for ``following``, null at group boundaries."""
        offset_specs = [
            (name, expr, "lag", "max_by") for name, expr in (previous or {}).items()
        ]
        offset_specs += [
            (name, expr, "lead", "min_by") for name, expr in (following or {}).items()
        ]

        def transform_whole(df: DataFrame) -> DataFrame:
            group_window = _over_clause(self.keys, self.order)
            return with_columns(
                df,
                **{
                    name: f"{offset_fn}({expr}) {group_window}"
                    for name, expr, offset_fn, _ in offset_specs
                },
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            sort_key = f"struct({', '.join(self.order)})"
            slice_window = _over_clause([*self.keys, "_slice"], self.order)
            cross_slice_window = _over_clause(self.keys, ["_slice"])
            carry_exprs = {
                f"_carried_{name}": f"{offset_fn}({boundary_fn}({expr}, {sort_key})) {cross_slice_window}"
                for name, expr, offset_fn, boundary_fn in offset_specs
            }
            columns = {
                name: f"if({offset_fn}(_slice) {slice_window} IS NULL, _carried_{name}, {offset_fn}({expr}) {slice_window})"
                for name, expr, offset_fn, _ in offset_specs
            }
            return self._derive_in_slices(df, carry_exprs, columns)

        return self._map(transform_whole, transform_sliced)

    def with_sums(
        self, running: Mapping[str, str], total: Mapping[str, str] | None = None
    ) -> OrderedGroups:
        """Add running sums (including the current row) and group totals of non-null expressions."""
        total, group_window = total or {}, _over_clause(self.keys)

        def transform_whole(df: DataFrame) -> DataFrame:
            cumulative_window = _over_clause(self.keys, self.order, CUMULATIVE_FRAME)
            columns = {
                name: f"sum({expr}) {cumulative_window}"
                for name, expr in running.items()
            }
            return with_columns(
                df,
                **columns,
                **{name: f"sum({expr}) {group_window}" for name, expr in total.items()},
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            slice_window = _over_clause(
                [*self.keys, "_slice"], self.order, CUMULATIVE_FRAME
            )
            preceding_slices_window = _over_clause(
                self.keys, ["_slice"], PRECEDING_FRAME
            )
            carry_exprs, columns = {}, {}
            for name, expr in running.items():
                carry_exprs[f"_carried_{name}"] = (
                    f"coalesce(sum(sum({expr})) {preceding_slices_window}, 0)"
                )
                columns[name] = f"_carried_{name} + sum({expr}) {slice_window}"
            for name, expr in total.items():
                carry_exprs[f"_carried_{name}"] = f"sum(sum({expr})) {group_window}"
                columns[name] = f"_carried_{name}"
            return self._derive_in_slices(df, carry_exprs, columns)

        return self._map(transform_whole, transform_sliced)

    def with_last_known(self, name: str, expr: str) -> OrderedGroups:
        """Add a column that forward-fills ``expr`` with its last non-null value within each group."""

        def transform_whole(df: DataFrame) -> DataFrame:
            return with_columns(
                df,
                **{
                    name: f"last({expr}, true) {_over_clause(self.keys, self.order, CUMULATIVE_FRAME)}"
                },
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            slice_window = _over_clause(
                [*self.keys, "_slice"], self.order, CUMULATIVE_FRAME
            )
            preceding_slices_window = _over_clause(
                self.keys, ["_slice"], PRECEDING_FRAME
            )
            last_in_slice = f"max_by({expr}, struct({', '.join(self.order)})) FILTER (WHERE {expr} IS NOT NULL)"
            carry_exprs = {
                "_carried": f"last({last_in_slice}, true) {preceding_slices_window}"
            }
            return self._derive_in_slices(
                df,
                carry_exprs,
                {name: f"coalesce(last({expr}, true) {slice_window}, _carried)"},
            )

        return self._map(transform_whole, transform_sliced)

    def _map(
        self,
        transform_whole: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )

    def _derive_in_slices(
        self, df: DataFrame, carry_exprs: Mapping[str, str], columns: Mapping[str, str]
    ) -> DataFrame:
        # Slices are ranges, so there is at most one summary row per shuffle partition plus one per sliced group.
        slice_keys = [*self.keys, "_slice"]
        joined_df = null_safe_broadcast_join(
            df, aggregate_by(df, slice_keys, **carry_exprs), slice_keys, "inner"
        )
        return with_columns(joined_df, **columns).drop(*carry_exprs)


def _slice(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every later step the same slices.
    return materialize(
        with_columns(
            df.repartitionByRange(*keys, *order), _slice="spark_partition_id()"
        ),
        "slices",
    )


def _over_clause(
    partition_by: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_by} {frame})"
