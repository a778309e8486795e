"""Helpers for building named columns from SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def with_column_once(df: DataFrame, output_col: str, expression: str) -> DataFrame:
    """Add an expensive column without recomputing it in downstream filters.

    Catalyst inlines a projected expression into each predicate that references it. It can't inline through
    a generator, so wrapping the expression in one ensures it is evaluated once per row.
    """
    return df.selectExpr("*", f"explode_outer(array({expression})) AS {output_col}")


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )
