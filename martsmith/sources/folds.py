"""Rules for merging rows that share a key. A table stores its rule with its pending changes for merge-on-read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.sizing import is_auto_broadcastable


@dataclass(frozen=True)
class MergeSpec:
    """A SQL aggregate for each column not in ``keys``. Merged rows that fail the ``keep`` predicate are dropped.

    The aggregates must give the same result whether rows are merged all at once or incrementally.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    keep: str = "true"

    @classmethod
    def latest(
        cls,
        columns: Sequence[str],
        keys: Sequence[str],
        order_by: Sequence[str],
        keep: str = "true",
    ) -> MergeSpec:
        """Build a spec that keeps the row with the highest ``order_by`` for each key."""
        return cls(keys, _build_pick_exprs("max_by", columns, keys, order_by), keep)

    @classmethod
    def first(
        cls, columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
    ) -> MergeSpec:
        """Build a spec that keeps the row with the lowest ``order_by`` for each key."""
        return cls(keys, _build_pick_exprs("min_by", columns, keys, order_by))

    def __call__(self, df: DataFrame) -> DataFrame:
        merged = df.groupBy(*self.keys).agg(
            *(F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        )
        return merged.where(self.keep).select(*df.columns)

    def onto(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into an already merged ``base``. Small change sets avoid shuffling unmatched rows."""
        changed_keys = changes.select(*self.keys)
        if not is_auto_broadcastable(changed_keys):
            return self(base.unionByName(changes))
        matched, unmatched = (
            base.join(changed_keys, list(self.keys), how)
            for how in ("left_semi", "left_anti")
        )
        return self(changes.unionByName(matched)).unionByName(unmatched)


def _build_pick_exprs(
    agg_func: str, columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, str]:
    value_columns = {name: f"`{name}`" for name in columns if name not in keys}
    row_expr = f"{agg_func}(struct({', '.join(value_columns.values())}), struct({', '.join(order_by)}))"
    return {
        name: f"{row_expr}.{quoted_name}" for name, quoted_name in value_columns.items()
    }
