"""Assertions for comparing a DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ignore_columns: tuple[str, ...] = ()
) -> None:
    """Assert that ``df`` without ``ignore_columns`` matches the query's column names, types and rows, in any row order."""
    actual = df.drop(*ignore_columns).toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def assert_one_to_one(df: DataFrame, key: str, *natural_key: str) -> None:
    """Assert that ``key`` is never null and maps one-to-one to ``natural_key``."""
    pairs = df.select(key, *natural_key).distinct().collect()
    assert (
        len({pair[0] for pair in pairs} - {None})
        == len({pair[1:] for pair in pairs})
        == len(pairs)
    )


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"[{_normalize_type(data_type.value_type)}]"
    if pa.types.is_struct(data_type):
        return str({field.name: _normalize_type(field.type) for field in data_type})
    return str(data_type)


def _sort_key(row: dict) -> str:
    return repr(
        [
            round(value, 6) + 0.0 if isinstance(value, float) else value
            for value in row.values()
        ]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
