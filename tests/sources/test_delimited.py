from decimal import Decimal

from martsmith.sources.delimited import (
    DelimitedFormat,
    get_valid_rows,
    get_corrupt_records,
)
from tests.building import ts, row_multiset, make_df

SALES_FORMAT = DelimitedFormat(
    "id bigint, name string, amount decimal(14,2), sold timestamp_ntz, status string",
    added_later=1,
    multi_line=True,
)
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    ' "Ж", 🍜 ',
    '"',
    "a\\",
    '\\"',
    "two\nlines",
    "a\r\nb\rc",
    "#1",
    "NULL",
    "\t",
]


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    rows = [
        (2**40, name, Decimal("-0.10"), ts("2022-03-13 02:30:00.000001"), name)
        for name in EDGE_CASE_NAMES
    ]
    rows.append((None,) * 5)
    SALES_FORMAT.write(
        make_df(spark, SALES_FORMAT.columns, rows), str(tmp_path / "out")
    )
    assert row_multiset(
        SALES_FORMAT.read(spark, str(tmp_path / "out"))
    ) == row_multiset([(*row, None) for row in rows])


def test_round_trip_preserves_edge_case_values_when_last_column_is_missing(
    spark, tmp_path
):
    legacy_format = DelimitedFormat(
        "id bigint, name string, amount decimal(14,2), sold timestamp_ntz",
        multi_line=True,
    )
    rows = [(1, name, None, None) for name in EDGE_CASE_NAMES] + [
        (2, "long " * 2_000, None, None)
    ]
    legacy_format.write(
        make_df(spark, legacy_format.columns, rows), str(tmp_path / "out")
    )
    assert row_multiset(
        SALES_FORMAT.read(spark, str(tmp_path / "out"))
    ) == row_multiset([(*row, None, None) for row in rows])


def test_malformed_lines_are_captured_as_corrupt_records(spark, tmp_path):
    # These malformed lines are synthetic.
    malformed_lines = [
        "x,a,1,,shipped",
        "3,a,lots,,shipped",
        "4,a,1,yesterday,shipped",
        "5,a",
        "6,a,1,,shipped,surplus",
    ]
    (tmp_path / "new.csv").write_text(
        "\n".join(["id,name,amount,sold,status", "1,a,1.5,,refunded", *malformed_lines])
    )
    (tmp_path / "old.csv").write_text("id,name,amount,sold\n2,b,3,\n")
    parsed_df = SALES_FORMAT.read(spark, str(tmp_path))
    assert row_multiset(get_valid_rows(parsed_df), "id", "status") == row_multiset(
        [(1, "refunded"), (2, None)]
    )
    assert row_multiset(get_corrupt_records(parsed_df)) == row_multiset(
        [(line,) for line in malformed_lines]
    )


def test_decimal_commas_and_carriage_returns(spark, tmp_path):
    decimal_comma_format = DelimitedFormat(
        "city string, lat double", separator=";", line_end="\r", decimal_mark=","
    )
    decimal_comma_format.write(
        make_df(spark, decimal_comma_format.columns, [("St. A, B", -33.865)]),
        str(tmp_path / "out"),
    )
    assert (
        next((tmp_path / "out").glob("*.csv")).read_bytes()
        == b"city;lat\rSt. A, B;-33,865\r"
    )
    assert row_multiset(
        get_valid_rows(decimal_comma_format.read(spark, str(tmp_path / "out")))
    ) == row_multiset([("St. A, B", -33.865)])
