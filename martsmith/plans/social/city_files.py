"""Reads the source city list from semicolon-separated files in two formats."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.audit import count_violations, enforce_constraints
from martsmith.sources.delimited import DelimitedFormat, get_valid_rows

CITY_FORMATS = {
    "point": DelimitedFormat(
        "id bigint, city string, lat double, lng double, timezone string",
        separator=";",
        line_end="\n",
    ),
    "comma": DelimitedFormat(
        "id bigint, city string, lat double, lng double",
        separator=";",
        line_end="\r",
        decimal_mark=",",
    ),
}


def read_city_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the city files in ``paths``, keyed by format name, and tag each row with its ``file_format``.

    A malformed line raises an error, because a missing city's events would silently be assigned to another city.
    """
    city_dfs = [
        CITY_FORMATS[name].read(spark, path).selectExpr(f"'{name}' AS file_format", "*")
        for name, path in paths.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), city_dfs
    )
    enforce_constraints(
        [
            count_violations(
                combined_df, {"unreadable city line": "unreadable_line IS NOT NULL"}
            )
        ]
    )
    return get_valid_rows(combined_df)
