"""Delimited text files with a header, read with an explicit schema. Corrupt records never fail a load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from martsmith.functions.text import parse_number
from martsmith.operators.columns import with_column_once
from martsmith.sources.layout import TableLayout

# The parser substitutes this for unquoted empty fields, to distinguish them from "".
NULL_SENTINEL = "\u0000"


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited file format: a DDL schema (``columns``) and its CSV dialect.

    ``added_later`` is the number of trailing columns missing from older files. With ``multi_line``, quoted
    fields may contain line breaks, but files can no longer be split across tasks.
    """

    columns: str
    separator: str = ","
    line_end: str | None = None
    decimal_mark: str = "."
    added_later: int = 0
    multi_line: bool = False

    def read(
        self, spark: SparkSession, path: str, partition_schema: str | None = None
    ) -> DataFrame:
        """Return one row per record: typed columns, ``partition_schema`` (DDL) columns and ``unreadable_line``.

        ``unreadable_line`` is null for valid records. It holds the record's text if the field count is wrong
        or a value cannot be cast to its declared type.
        """
        fields = StructType.fromDDL(self.columns).fields
        partition_columns = (
            StructType.fromDDL(partition_schema).names if partition_schema else []
        )
        options = {
            **self._dialect,
            "nullValue": NULL_SENTINEL,
            "columnNameOfCorruptRecord": "_misshapen",
        }
        schema = ", ".join(filter(None, [_to_string_schema(fields), partition_schema]))
        df = (
            spark.read.schema(schema)
            .options(header=True, multiLine=self.multi_line, **options)
            .csv(path)
        )
        # Spark counts only the fields that a query uses. Wrapping them in a struct prevents column pruning.
        names = ", ".join(f"`{field.name}`" for field in fields)
        df = with_column_once(df, "_line", f"struct({names}, _misshapen)").select(
            "_line", *partition_columns
        )
        if self.added_later:
            df = df.withColumn("_line", self._in_either_layout(fields, options))

        raw_exprs = {field.name: f"_line.`{field.name}`" for field in fields}
        casts = {
            field.name: self._value(raw_exprs[field.name], field) for field in fields
        }
        cast_failed = " OR ".join(
            f"({raw_exprs[name]} IS NOT NULL AND {expr} IS NULL)"
            for name, expr in casts.items()
        )
        raw_line = f"array_join(array({', '.join(raw_exprs.values())}), '{self.separator}', '')"
        return df.selectExpr(
            *(f"{expr} AS `{name}`" for name, expr in casts.items()),
            *partition_columns,
            f"coalesce(_line._misshapen, if({cast_failed}, {raw_line}, NULL)) AS unreadable_line",
        )

    def write(
        self, df: DataFrame, path: str, layout: TableLayout = TableLayout()
    ) -> None:
        """Write ``df`` in this format to ``path``, which must not already exist."""
        exprs = []
        for field in StructType.fromDDL(self.columns):
            expr = f"cast(`{field.name}` AS string)"
            if isinstance(field.dataType, FractionalType):
                expr = f"replace({expr}, '.', '{self.decimal_mark}')"
            exprs.append(f"{expr} AS `{field.name}`")
        writer = layout.writer(df.selectExpr(*exprs, *layout.partition_by))
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        writer.options(header=True, **whitespace_options, **self._dialect).csv(path)

    @property
    def _dialect(self) -> dict[str, str]:
        return {
            "sep": self.separator,
            "escape": '"',
            **({"lineSep": self.line_end} if self.line_end else {}),
        }

    def _value(self, raw_expr: str, field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return raw_expr
        if isinstance(field.dataType, FractionalType):
            return parse_number(
                f"replace({raw_expr}, '{self.decimal_mark}', '.')",
                field.dataType.simpleString(),
            )
        return f"try_cast({raw_expr} AS {field.dataType.simpleString()})"

    def _in_either_layout(
        self, fields: list[StructField], options: dict[str, str]
    ) -> Column:
        """Reparse a corrupt record, padded with empty fields for the columns missing from older files."""
        padded = F.concat(
            F.rtrim("_line._misshapen", F.lit("\r\n")),
            F.lit(self.separator * self.added_later),
        )
        reparsed = F.from_csv(padded, _to_string_schema(fields), options)
        is_recovered = (
            F.expr("_line._misshapen IS NOT NULL") & reparsed["_misshapen"].isNull()
        )
        return F.when(is_recovered, reparsed).otherwise(F.col("_line"))


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `DelimitedFormat.read`."""
    return df.where("unreadable_line IS NULL").drop("unreadable_line")


def get_corrupt_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the text of the corrupt records from `DelimitedFormat.read`, along with ``extra_columns``."""
    return df.where("unreadable_line IS NOT NULL").select(
        *extra_columns, "unreadable_line"
    )


def _to_string_schema(fields: list[StructField]) -> str:
    return ", ".join(
        [*(f"`{field.name}` string" for field in fields), "_misshapen string"]
    )
