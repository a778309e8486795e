import math
from datetime import date
from decimal import Decimal

import pytest

from martsmith.functions import sphere, text, times
from tests.building import ts

# This time falls in the daylight saving gap of the test session's time zone, America/New_York.
DST_GAP_TIME = times.timestamp_literal(ts("2022-03-13 02:30:15.750"))
NOON = times.timestamp_literal(ts("2022-03-14 12:00"))


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (times.format_timestamp(DST_GAP_TIME), "2022-03-13 02:30:15"),
        (times.time_of_day(DST_GAP_TIME), "02:30:15"),
        (times.truncate_to_second(DST_GAP_TIME), ts("2022-03-13 02:30:15")),
        (times.truncate_to_hour(DST_GAP_TIME), ts("2022-03-13 02:00")),
        (times.week_start(DST_GAP_TIME), date(2022, 3, 7)),
        (times.month_start(DST_GAP_TIME), date(2022, 3, 1)),
        (times.date_from_key(times.date_key(DST_GAP_TIME)), date(2022, 3, 13)),
        (times.epoch_seconds(DST_GAP_TIME), 1647138615),
        (times.epoch_seconds("TIMESTAMP_NTZ '1969-12-31 23:59:58.5'"), -2),
        (
            times.to_utc_time("timestamp_micros(1647138615750000)"),
            ts("2022-03-13 02:30:15.750"),
        ),
        (times.iso_week("DATE '2022-01-02'"), "2021-W52"),
        (times.iso_week("DATE '2024-12-30'"), "2025-W01"),
        (times.whole_days_between(DST_GAP_TIME, NOON), 1),
        (times.whole_days_between(NOON, DST_GAP_TIME), -1),
        (times.to_local_time(NOON, "'Asia/Kathmandu'"), ts("2022-03-14 17:45")),
        (times.to_local_time(NOON, "'America/Chicago'"), ts("2022-03-14 07:00")),
        (
            times.parse_timestamp("'2022-03-13 02:30:15.75'"),
            ts("2022-03-13 02:30:15.750"),
        ),
        (times.parse_timestamp("'2022-03-13'"), None),
        (times.parse_timestamp("'2022-02-30 10:00:00'"), None),
        (text.parse_number("'0.0125'", "decimal(14,3)"), Decimal("0.013")),
        (text.parse_number("'1e-999999999'", "decimal(14,3)"), None),
        (text.parse_integer("'300.0'", "int"), 300),
        (text.parse_integer("'300.5'", "int"), None),
        (text.parse_integer("'9007199254740993'", "bigint"), 9007199254740993),
        (text.split_colon_fields("'1p::: van'", 2), ["1p", " van"]),
        (text.split_colon_fields("'1p:van:night'", 2), None),
        (text.split_colon_fields("':van'", 2), None),
        (sphere.is_valid_coordinate("-90", "180"), True),
        (sphere.is_valid_coordinate("double('NaN')", "0"), False),
        (sphere.haversine_km("0", "NULL", "0", "0"), None),
        (
            sphere.haversine_km("0", "179.5", "0", "-179.5"),
            pytest.approx(6371 * math.pi / 180),
        ),
        (
            sphere.haversine_km("8.3", "10", "-8.3", "-170"),
            pytest.approx(6371 * math.pi),
        ),
        (sphere.haversine_km("90", "0", "90", "120"), pytest.approx(0, abs=1e-9)),
    ],
    ids=lambda value: str(value)[:24],
)
def test_scalar_function(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected
