"""Global rankings that avoid a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.operators.ordered import OrderedGroups


def compute_quantile_scores(
    df: DataFrame,
    key: str,
    metrics: Mapping[str, str],
    first_by: Sequence[str] = (),
    num_buckets: int = 5,
    group_size: int | None = None,
) -> DataFrame:
    """Score every row from 1 to ``num_buckets`` on each metric, based on its global rank.

    Rows are ranked by ``first_by``, the metric and the unique ``key``, then split into buckets of
    ``group_size`` (by default the row count over ``num_buckets``, rounded up). The last bucket takes any remainder.
    Metrics must be exact numerics; they are unpivoted so that one range shuffle ranks them all. The result has
    the columns of ``df`` and one score per metric.
    """
    stack_args = ", ".join(
        f"'{name}', cast({expr} AS decimal(38,6))" for name, expr in metrics.items()
    )
    unpivoted_df = df.selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (_metric, _value)"
    )
    metric_groups = OrderedGroups.few(
        unpivoted_df, ["_metric"], [*first_by, "_value", key]
    )
    ranked_df = metric_groups.with_sums(
        running={"_place": "1"}, total={"_entries": "1"}
    ).rows
    bucket_size = group_size or f"((_entries + {num_buckets - 1}) DIV {num_buckets})"
    score = (
        f"cast(least({num_buckets}, (_place - 1) DIV {bucket_size} + 1) AS smallint)"
    )
    scores = {
        name: f"max({score}) FILTER (WHERE _metric = '{name}')" for name in metrics
    }
    return aggregate_by(ranked_df, df.columns, **scores)
