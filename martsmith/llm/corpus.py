"""Helpers for building document keys and adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Return a non-null struct key that sorts by id, with a content hash to distinguish texts that share an id."""
    return F.struct(
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(text).alias("content"),
    )


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and append its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "computed")
    df = df.withColumn(temp_col, struct)
    field_names = {name.lower() for name in df.schema[temp_col].dataType.names}
    return df.select(
        *(
            quote_identifier(name)
            for name in df.columns[:-1]
            if name.lower() not in field_names
        ),
        f"{temp_col}.*",
    )
