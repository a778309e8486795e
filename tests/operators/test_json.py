import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.operators.canonical_json import with_canonical_json
from martsmith.operators.json_fields import with_parsed_json
from tests.building import ts, make_df, get_physical_plan

SCHEMA = "cost decimal(19,5), at timestamp_ntz, user struct<id: string>, items array<struct<count: int>>"
ALL_NULL_ROW = {"cost": None, "at": None, "user": None, "items": None}

# The malformed JSON strings in this module are synthetic test data.
PARSE_CASES = {
    '{"cost": 12345678901234.123455, "extra": [1]}': {
        "cost": Decimal("12345678901234.12346")
    },
    '{"cost": 12345678901234.123455, "user": 5}': {
        "cost": Decimal("12345678901234.12346")
    },
    '{"cost": "1,5", "user": {"id": "Ж \\"x\\" "}}': {"user": {"id": 'Ж "x" '}},
    '{"cost": true, "at": "2022-03-13 02:30:00.25"}': {
        "at": ts("2022-03-13 02:30:00.250")
    },
    '{"at": "2022-03-13 02:30:00"}': {"at": ts("2022-03-13 02:30")},
    '{"cost": 1e30, "at": "2022-03-13"}': {},
    '{"items": [{"count": 2.0}, 7, {"count": 2.5}]}': {
        "items": [{"count": 2}, None, {"count": None}]
    },
    '{"items": {"count": 1}, "COST": 3}': {},
    '{"cost": 3, "items": [{"count": 1}, {"cou': None,
    '{"cost": 3} and more': None,
    '{"cost": 3}}': None,
    '{"cost": 3},"x":1': None,
    '{"cost": 3},"complete":true}': None,
    '{"cost": "much"},"content":{"cost": 3}': None,
    '{"cost": "much", 1: 2}': None,
    '{"cost": 1, "cost": 3, "items": [{"count": 2}]}': {
        "cost": Decimal(3),
        "items": [{"count": 2}],
    },
    '{"cost": 1, "cost": 3, "items": [{"count": 2.0}]}': {
        "cost": Decimal(3),
        "items": [{"count": 2}],
    },
    ' {"cost": 1.234567890123456789E13, "user": "{\\"id\\": 1}"}': {
        "cost": Decimal("12345678901234.56789")
    },
    '{"cost": false, "user": {"id": {"n": [-1, "s"]}}}': {
        "user": {"id": '{"n":[-1,"s"]}'}
    },
    "{'cost': 3}": None,
    '[{"cost": 3}]': None,
    "null": None,
    "": None,
    None: None,
}


def canonical(spark, texts) -> dict:
    df = make_df(
        spark, "original string, text string", [(text, text) for text in texts]
    )
    return dict(with_canonical_json(df, "text", "canonical").collect())


def test_parses_fields_independently_and_returns_null_for_invalid_json(spark):
    parsed_df = with_parsed_json(
        make_df(spark, "text string", [(text,) for text in PARSE_CASES]),
        "text",
        SCHEMA,
        "value",
    )
    expected = {
        text: None if fields is None else {**ALL_NULL_ROW, **fields}
        for text, fields in PARSE_CASES.items()
    }
    assert {
        row["text"]: row["value"] for row in parsed_df.toArrow().to_pylist()
    } == expected


def test_filters_on_parsed_fields_do_not_reparse_json(spark):
    parsed_df = with_parsed_json(
        spark.range(5).selectExpr("string(id) AS text"), "text", "a int, b int", "value"
    )
    filtered_plan = get_physical_plan(
        parsed_df.where("value.a > 1 AND value.b > 1").select("value.*")
    )
    assert filtered_plan.count("from_json(StructField(content") == 1
    assert filtered_plan.count("from_json(") == get_physical_plan(parsed_df).count(
        "from_json("
    )


def test_equivalent_json_strings_have_same_canonical_form(spark):
    variants = [
        '{"b": [300.0, -0.0, 0.50], "a": {"z": "\\u00e9\\u001f\\\\u00ab", "y": null}}',
        '{"a":{"y":null,"z":"é\\u001F\\\\u00ab"},"b":[3e2,0,5E-1]}',
        '{"b":1,"a":{"y":null,"z":"é\\u001f\\\\u00ab"},"b":[300,0,0.5000000000000000000000000000000000000000]}',
    ]
    expected = '{"a":{"y":null,"z":"é\\u001F\\\\u00ab"},"b":[300,0,0.5]}'
    assert set(canonical(spark, variants).values()) == {expected}


def test_canonical_keys_are_in_code_point_order_and_invalid_json_is_null(spark):
    invalid = ['{"a": 1', '{"a": 1} x', '{"a": 1},"x":1', '{"a": NaN}', "", None]
    assert canonical(spark, ['{"🍜": 1, "Ｚ": 2}', *invalid]) == {
        '{"🍜": 1, "Ｚ": 2}': '{"Ｚ":2,"🍜":1}',
        **dict.fromkeys(invalid),
    }


JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=6,
)


@settings(max_examples=5, deadline=None, database=None)
@given(values=st.lists(JSON_VALUES, min_size=10, max_size=30))
def test_canonical_json_preserves_value_and_ignores_formatting(spark, values):
    pairs = [
        (
            json.dumps(value),
            json.dumps(value, ensure_ascii=False, sort_keys=True, indent=1),
        )
        for value in values
    ]
    canonical_by_text = canonical(spark, [text for pair in pairs for text in pair])
    for default_json, pretty_json in pairs:
        assert canonical_by_text[default_json] == canonical_by_text[pretty_json]
        assert json.loads(
            canonical_by_text[default_json], parse_float=Decimal
        ) == json.loads(default_json, parse_float=Decimal)
