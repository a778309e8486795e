"""Spans of a text, as structs with a ``start`` and an exclusive ``end`` in code points. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.corpus import document_key, quote_identifier, sanitize_text

# Java's UTF-32 decoder swallows a leading byte order mark, so it is given one that isn't part of the text.
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` or a lambda in it uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or other associative ``combine`` of an array, in a logarithmic number of passes."""

    def reach_further(partial: Column, doublings: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), doublings)
        return F.transform(
            partial,
            lambda own, i: F.when(i < reach, own).otherwise(
                combine(partial[i - reach], own)
            ),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(passes, array, reach_further)

    return let(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """``text`` with ``replacement`` in place of every stretch that the spans, in any order and overlapping, cover."""

    def gaps(ordered: Column) -> Column:
        covered_until = F.concat(
            F.array(F.lit(0)), prefix_scan(ordered["end"], F.greatest)
        )
        next_start = F.concat(ordered["start"], F.array(F.length(text)))
        between = F.zip_with(
            covered_until,
            next_start,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )
        return F.filter(
            between,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(ordered)),
        )

    # In UTF-32 a code point's offset is known, whereas UTF-8 would be walked from its start for every gap.
    def piece(wide: Column, gap: Column) -> Column:
        content = F.substring(
            wide, gap["start"] * 4 + 1, (gap["end"] - gap["start"]) * 4
        )
        return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), content), "UTF-32")

    bounds = F.transform(
        spans,
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    kept = let(F.sort_array(bounds), gaps)
    pieces = let(
        F.encode(text, "UTF-32"),
        lambda wide: F.transform(kept, lambda gap: piece(wide, gap)),
    )
    return F.array_join(pieces, replacement)


def with_spans_replaced(
    docs: DataFrame, spans: str, replacement: str = ""
) -> DataFrame:
    """Apply `without_spans` to the rows that have some in the column ``spans``, and correct their ``n_chars``."""
    is_edited = F.size(spans) > 0
    edited = replace_spans(sanitize_text(), F.col(spans), replacement)
    docs = docs.withColumn("text", F.when(is_edited, edited).otherwise(F.col("text")))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(is_edited, length).otherwise(F.col("n_chars"))
    )


def join_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Give each document, as column ``name``, the ``finding`` under its `document_key` in ``findings``, or null.

    The findings are the side that is hashed, so the texts are shuffled once and never sorted.
    """
    same = document_key("document.doc_id", "document.text") == F.col("found.key")
    joined = docs.alias("document").join(
        findings.hint("shuffle_hash").alias("found"), same, "left"
    )
    own = (
        f"document.{quote_identifier(column)}"
        for column in docs.columns
        if column.lower() != name.lower()
    )
    return joined.select(*own, F.col("found.finding").alias(name))
