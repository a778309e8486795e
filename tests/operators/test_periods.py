import random
from datetime import datetime

from martsmith.operators.periods import (
    join_covering_periods,
    merge_adjacent_periods,
    with_active_to,
    with_value_as_of,
)
from tests.building import row_multiset, make_df

PERIODS_SCHEMA = (
    "dish string, price int, active_from timestamp_ntz, active_to timestamp_ntz"
)


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2022, 1, day_of_month)


def make_periods(*rows):
    return [(dish, price, day(start), day(end)) for dish, price, start, end in rows]


def test_active_to_is_start_of_next_version(spark):
    expected = make_periods(("a", 1, 1, 5), ("a", 2, 5, None), ("b", 1, 2, None))
    assert row_multiset(
        with_active_to(
            make_df(spark, PERIODS_SCHEMA, expected).drop("active_to"), ["dish"]
        )
    ) == row_multiset(expected)


def test_merges_only_adjacent_periods_with_equal_values(spark, either_plan):
    constant = [("steady", 1, start, start + 1) for start in range(1, 25)]
    changing = [
        ("a", None, 1, 2),
        ("a", None, 2, 3),
        ("a", 5, 3, 4),
        ("a", 5, 6, 7),
        ("a", 5, 7, None),
    ]
    merged_df = merge_adjacent_periods(
        make_df(spark, PERIODS_SCHEMA, make_periods(*constant, *changing)),
        ["dish"],
        ["price"],
    )
    assert row_multiset(merged_df) == row_multiset(
        make_periods(
            ("steady", 1, 1, 25), ("a", None, 1, 3), ("a", 5, 3, 4), ("a", 5, 6, None)
        )
    )


def test_as_of_lookup_includes_period_start_and_excludes_end(spark, either_plan):
    prices_df = make_df(
        spark,
        PERIODS_SCHEMA,
        make_periods(
            ("a", 10, 2, 4), ("a", None, 4, 5), ("a", 20, 5, 6), ("a", 30, 8, None)
        ),
    )
    price_by_day = {
        1: None,
        2: 10,
        3: 10,
        4: None,
        5: 20,
        6: None,
        7: None,
        8: 30,
        31: 30,
    }
    expected = [
        ("a", day(day_of_month), sale, price)
        for day_of_month, price in price_by_day.items()
        for sale in (1, 2, 2)
    ]
    expected.append(("unlisted", day(9), 1, None))
    sales_df = make_df(
        spark, "dish string, sold timestamp_ntz, sale int, price int", expected
    ).drop("price")
    assert row_multiset(
        with_value_as_of(sales_df, prices_df, ["dish"], "sold", "price")
    ) == row_multiset(expected)


def test_range_join_matches_brute_force_for_any_period_length(spark, either_plan):
    rng = random.Random(3)
    starts = [rng.randrange(-(10**6), 10**6) for _ in range(60)]
    periods = [
        (rng.choice("ab"), start, start + 7 ** rng.randrange(9) - 2) for start in starts
    ]
    periods += [("a", -(2**63), 2**63 - 1), ("b", 4096, 4096)]
    points = [(rng.choice("abc"), rng.randrange(-(10**6), 10**6)) for _ in range(200)]
    points += [
        (key, boundary) for key, first, last in periods for boundary in (first, last)
    ]
    joined_df = join_covering_periods(
        make_df(spark, "key string, moment bigint", points),
        make_df(spark, "key string, first bigint, last bigint", periods),
        ["key"],
        "moment",
        "first",
        "last",
    )
    expected = [
        (key, t, low, high)
        for key, t in points
        for period_key, low, high in periods
        if key == period_key and low <= t <= high
    ]
    assert row_multiset(joined_df) == row_multiset(expected)
