"""Validate relational constraints on DataFrames: check constraints, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from martsmith.operators.columns import aggregate_by
from martsmith.sizing import collect_bounded


class ConstraintError(ValueError):
    """Raised when loaded data violates a constraint that downstream steps rely on."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{rule}: {count} violations" for rule, count in violations.items()
            )
        )
        self.violations = dict(violations)


def find_violations(
    df: DataFrame, row_id: str, violation_conditions: Mapping[str, str]
) -> DataFrame:
    """Return ``rule`` and ``row_id`` for every rule that each row violates, in a single pass."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in violation_conditions.items()
    )
    return df.selectExpr(
        f"explode(array({rule_exprs})) AS rule", f"{row_id} AS row_id"
    ).where("rule IS NOT NULL")


def count_violations(
    df: DataFrame, violation_conditions: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Count ``violations`` per ``rule`` in a single pass, including zero counts. Rows are weighted by ``weight``."""
    count_exprs = ", ".join(
        f"'{rule}', coalesce(sum({weight}) FILTER (WHERE {condition}), 0L)"
        for rule, condition in violation_conditions.items()
    )
    return df.selectExpr(f"map({count_exprs}) AS counts").selectExpr(
        "explode(counts) AS (rule, violations)"
    )


def count_duplicate_keys(rule: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the values of ``keys`` that occur more than once. The output schema matches `count_violations`."""
    return count_violations(
        aggregate_by(df, keys, _rows="count(*)"), {rule: "_rows > 1"}
    )


def count_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `count_violations`, for the bigint foreign keys of ``df``. ``parents`` maps each key to its parent table.

    ``repeated <key>`` counts the values duplicated in the parent, and ``unknown <key>`` counts the rows
    whose value is null or missing from the parent. All keys are unpivoted, so one shuffle checks them all.
    """
    stack_args = ", ".join(f"'{key}', {key}, false" for key in parents)
    stacked_df = reduce(
        DataFrame.union,
        (
            parent_df.selectExpr(f"'{key}'", key, "true")
            for key, parent_df in parents.items()
        ),
        df.selectExpr(
            f"stack({len(parents)}, {stack_args}) AS (key, value, in_parent)"
        ),
    )
    counts_df = aggregate_by(
        stacked_df,
        ["key", "value"],
        owners="count_if(in_parent)",
        users="count_if(NOT in_parent)",
    )
    violations_df = counts_df.selectExpr(
        """stack(2, 'repeated ' || key, if(owners > 1, 1L, 0L),
            'unknown ' || key, if(owners = 0 OR value IS NULL, users, 0L)) AS (rule, violations)"""
    )
    return aggregate_by(violations_df, ["rule"], violations="sum(violations)")


def enforce_constraints(violation_counts: Iterable[DataFrame]) -> None:
    """Evaluate violation counts in one Spark action, and raise `ConstraintError` unless all are 0."""
    violations = collect_bounded(
        reduce(DataFrame.unionByName, violation_counts).where("violations > 0")
    )
    if violations:
        raise ConstraintError(dict(sorted(violations)))
