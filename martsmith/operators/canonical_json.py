"""Canonicalize JSON so that documents can be compared as strings.

The canonical form has no whitespace between tokens, object keys in code point order, unescaped letters, and
numbers in plain decimal notation without trailing zeros.
"""

from __future__ import annotations

import decimal
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.columns import with_column_once
from martsmith.operators.json_fields import is_single_json_value
from martsmith.sizing import ensure_min_parallelism
from martsmith.sources.scratch import materialize

# Spark's variant type serializes JSON canonically, except that it parses numbers with an exponent or very many
# digits as doubles, and sorts keys by UTF-16 code unit, which misorders non-BMP characters.
INEXACT_NUMBER = r"(?:^|[:,\[])\s*+-?+[\d.]++(?:[eE]|(?<=[\d.]{38}))"
NON_BMP_KEY = r'[\x{10000}-\x{10FFFF}](?:[^"\\]++|\\.)*+":'


def with_canonical_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Replace ``json_col`` with its canonical form in ``output_col``. Invalid JSON becomes null.

    Runs on the JVM, falling back to a pandas UDF only for documents that Spark can't canonicalize exactly.
    """
    other_cols = [column for column in df.columns if column != json_col]
    canonical_df = with_column_once(
        ensure_min_parallelism(df),
        output_col,
        f"if({is_single_json_value(json_col)}, to_json(try_parse_json({json_col})), NULL)",
    )
    inexact = f"{json_col} RLIKE r'{INEXACT_NUMBER}'"
    misordered = f"{output_col} RLIKE r'{NON_BMP_KEY}'"
    needs_fallback = f"{output_col} IS NULL OR {inexact} OR {misordered}"
    canonical_df = materialize(
        canonical_df.selectExpr(
            *other_cols,
            output_col,
            f"if({needs_fallback}, {json_col}, NULL) AS _doubtful",
        ),
        "canonical",
    )

    result_df = canonical_df.where("_doubtful IS NULL")
    fallback_df = canonical_df.where("_doubtful IS NOT NULL")
    if not fallback_df.isEmpty():
        result_df = result_df.unionByName(
            fallback_df.withColumn(output_col, _canonicalize_exact(F.col("_doubtful")))
        )
    return result_df.drop("_doubtful")


def _canonicalize_exact(json_col: Column) -> Column:
    """Canonicalize JSON in a pandas UDF without losing numeric precision.

    The helpers are nested so that they are serialized with the task and executors don't need this package.
    """

    def parse_decimal(literal: str) -> decimal.Decimal:
        value = decimal.Decimal(literal)
        if not value.is_finite():
            raise ValueError(literal)
        return value.normalize(
            decimal.Context(len(literal), Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX)
        )

    def serialize(value: object) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{serialize(key)}:{serialize(value[key])}" for key in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        if isinstance(value, decimal.Decimal):
            return (
                format(value, "f" if abs(value.adjusted()) < 100 else "e")
                if value
                else "0"
            )
        # Uppercase the hex digits of Unicode escapes to match the JVM's output.
        text = json.dumps(value, ensure_ascii=False).encode(errors="replace").decode()
        return re.sub(
            r"\\(?:u(\w{4})|.)",
            lambda match: rf"\u{match[1].upper()}" if match[1] else match[0],
            text,
        )

    def try_canonicalize(text: str) -> str | None:
        try:
            return serialize(
                json.loads(
                    text,
                    parse_int=parse_decimal,
                    parse_float=parse_decimal,
                    parse_constant=parse_decimal,
                )
            )
        except (ValueError, ArithmeticError, RecursionError):
            return None

    @F.pandas_udf("string")
    def canonicalize_udf(batch: pd.Series) -> pd.Series:
        return batch.map(try_canonicalize)

    return canonicalize_udf(json_col)
