"""Parse typed fields from possibly malformed JSON.

A missing or unparseable field becomes null without affecting other fields. Invalid JSON yields no fields at all,
whereas ``from_json`` alone would return a partial result up to the syntax error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from martsmith.functions.text import parse_number, parse_integer
from martsmith.functions.times import parse_timestamp
from martsmith.operators.columns import with_columns, with_column_once

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    # The default locale would parse the quoted decimal "1,5" as 15. This one uses a decimal point and no commas.
    "locale": "de-CH",
    "columnNameOfCorruptRecord": "damage",
}

# Matches the rest of a JSON string after its opening quote.
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'


def with_parsed_json(
    df: DataFrame, json_expr: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_expr`` with ``schema`` (a struct or array type in DDL) and add the result as ``output_col``.

    The result is null unless the input is exactly one valid JSON value of that type. Duplicate keys use the last value.
    Decimals are parsed exactly and rounded half up. A single ``from_json`` handles most records. Only those it flags
    as corrupt are reparsed level by level, so that each field is parsed independently.
    """
    target_type = DataType.fromDDL(schema)
    parsed_df = with_columns(
        df,
        _strict=_parse_with_envelope(
            json_expr, f"content {target_type.simpleString()}, damage string"
        ),
    )
    fallback_expr = f"if({_parse_with_envelope(json_expr, 'complete boolean')}.complete, {_cast_tagged_value(_add_type_tags(json_expr), target_type)}, NULL)"
    value_expr = f"if({is_single_json_value(json_expr)}, if(_strict.damage IS NULL, _strict.content, {fallback_expr}), NULL)"
    return with_column_once(parsed_df, output_col, value_expr).drop("_strict")


def json_member(json_expr: str, key: str) -> str:
    """Build SQL that extracts the JSON object or array at ``key`` of a valid object, keeping numbers verbatim."""
    return _strip_type_tags(
        f"from_json({_add_type_tags(json_expr)}, 's{key} string').s{key}"
    )


def is_single_json_value(json_expr: str) -> str:
    """Build a SQL predicate that rejects trailing content after the first JSON value, which Spark's parsers ignore.

    The input is embedded as the first member of an object. Trailing content either invalidates that object or adds
    keys to it. It can't pass the check by closing the object early, because the last key is the input's own hash.
    """
    sentinel_key = f"string(xxhash64({json_expr}))"
    return f"""json_object_keys(concat('{{"":', {json_expr}, ',"', {sentinel_key}, '":0}}')) <=> array('', {sentinel_key})"""


def _parse_with_envelope(json_expr: str, schema: str) -> str:
    """Build SQL that wraps the JSON as an envelope's ``content`` and parses the envelope with ``schema``.

    The envelope's ``complete`` field is true if the content is well-formed.
    """
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in STRICT_OPTIONS.items()
    )
    return f"""from_json(concat('{{"content":', {json_expr}, ',"complete":true}}'), '{schema}', map({options}))"""


def _add_type_tags(json_expr: str) -> str:
    """Build SQL that prefixes every string and key with ``s``, and turns every number into an ``n``-prefixed string.

    This keeps numbers from being parsed as doubles, and strings from being mistaken for nested values.
    """
    tagged_strings = (
        f"""regexp_replace({json_expr}, r'"({STRING_TAIL_PATTERN})', '"s$1')"""
    )
    return rf"""regexp_replace({tagged_strings}, r'\G((?:"{STRING_TAIL_PATTERN}|[^"\d-]++)*+)([-+.\deE]++)', '$1"n$2"')"""


def _strip_type_tags(json_expr: str) -> str:
    return f"""regexp_replace({json_expr}, r'"n([^"]*+)"|(")s({STRING_TAIL_PATTERN})', '$1$2$3')"""


def _cast_tagged_value(value_expr: str, target_type: DataType) -> str:
    """Build SQL that casts a value tagged by `_add_type_tags`: a JSON object or array, or the content of a string."""
    if isinstance(target_type, StructType):
        string_schema = ", ".join(f"s{field.name} string" for field in target_type)
        members = rf"from_json(if({value_expr} RLIKE r'^\s*\{{', {value_expr}, NULL), '{string_schema}')"
        fields = ", ".join(
            f"'{field.name}', {_cast_tagged_value(f'_object.s{field.name}', field.dataType)}"
            for field in target_type
        )
        return f"transform(array({members}), _object -> if(_object IS NULL, NULL, named_struct({fields})))[0]"
    if isinstance(target_type, ArrayType):
        elements = rf"from_json(if({value_expr} RLIKE r'^\s*\[', {value_expr}, NULL), 'array<string>')"
        return f"transform({elements}, _element -> {_cast_tagged_value('_element', target_type.elementType)})"
    content = f"substring({value_expr}, 2)"
    if isinstance(target_type, TimestampNTZType):
        return parse_timestamp(content)
    if isinstance(target_type, DecimalType):
        return parse_number(content, target_type.simpleString())
    if isinstance(target_type, IntegralType):
        return parse_integer(content, target_type.simpleString())
    return f"if(left({value_expr}, 1) IN ('s', 'n'), {content}, {_strip_type_tags(value_expr)})"
