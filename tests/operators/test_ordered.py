import math
import random

import pytest

from martsmith.operators.columns import with_columns
from martsmith.operators.ordered import OrderedGroups
from martsmith.operators.ranking import compute_quantile_scores
from tests.building import row_multiset, make_df


@pytest.fixture
def readings(spark):
    rng = random.Random(2)
    keys = ["hot"] * 150 + [None] * 40 + [f"k{rng.randrange(30)}" for _ in range(100)]
    values = [
        None if 30 < step < 110 else rng.choice([None, 0, 1, 2, -3])
        for step in range(len(keys))
    ]
    rows = [(key, step, value) for step, (key, value) in enumerate(zip(keys, values))]
    rng.shuffle(rows)
    return make_df(spark, "key string, step int, value int", [*rows, ("hot", None, 5)])


def with_ordered_group_metrics(groups: OrderedGroups):
    groups = groups.with_neighbours(
        previous={"before": "value"}, following={"after": "value"}
    )
    return (
        groups.with_sums(running={"so_far": "coalesce(value, 0)"})
        .with_last_known("known", "value")
        .rows
    )


def with_reference_windows(df, partition_clause: str):
    over = f"OVER ({partition_clause} ORDER BY step)"
    return with_columns(
        df,
        before=f"lag(value) {over}",
        after=f"lead(value) {over}",
        so_far=f"sum(coalesce(value, 0)) {over}",
        known=f"last(value, true) {over}",
    )


def test_ordered_groups_match_window_functions(readings, either_plan):
    actual_df = with_ordered_group_metrics(
        OrderedGroups.of(readings, ["key"], ["step"])
    )
    assert row_multiset(actual_df) == row_multiset(
        with_reference_windows(readings, "PARTITION BY key")
    )


def test_single_group_matches_unpartitioned_window(readings, tiny_tasks):
    assert row_multiset(
        with_ordered_group_metrics(OrderedGroups.few(readings, [], ["step"]))
    ) == row_multiset(with_reference_windows(readings, ""))


def test_only_hot_groups_are_sliced(readings, tiny_tasks):
    sliced_df = OrderedGroups.of(readings, ["key"], ["step"]).sliced
    assert set(row_multiset(sliced_df, "key")) == {
        key for key, row_count in row_multiset(readings, "key").items() if row_count > 8
    }
    assert max(row_multiset(sliced_df, "_slice").values()) < 100


def test_neighbours_skip_slices_emptied_by_filter(readings, tiny_tasks):
    filtered_groups = OrderedGroups.of(readings, ["key"], ["step"]).where(
        "value IS NOT NULL"
    )
    expected_df = with_columns(
        readings.where("value IS NOT NULL"),
        before="lag(step) OVER (PARTITION BY key ORDER BY step)",
        total="sum(value) OVER (PARTITION BY key)",
    )
    actual = filtered_groups.with_neighbours(previous={"before": "step"}).with_sums(
        running={}, total={"total": "value"}
    )
    assert row_multiset(actual.rows) == row_multiset(expected_df)


def test_duplicates_are_aggregated_before_ordering(spark, either_plan):
    df = make_df(
        spark, "key string, step int", [("a", 1)] * 60 + [("a", 2)] * 3 + [("b", 1)] * 2
    )
    groups = OrderedGroups.of(df, ["key"], ["step"], copies="copies").with_sums(
        running={"so_far": "copies"}
    )
    assert row_multiset(groups.rows) == row_multiset(
        [("a", 1, 60, 60), ("a", 2, 3, 63), ("b", 1, 2, 2)]
    )


@pytest.mark.parametrize(
    ("count", "group_size"), [(0, None), (3, None), (101, None), (101, 10)]
)
def test_quantile_scores_follow_global_order(spark, tiny_tasks, count, group_size):
    users = [(user_id, user_id % 3, -user_id) for user_id in range(count)]
    metrics = {"by_ties": "tied", "by_debt": "debt"}
    users_df = make_df(spark, "user int, tied int, debt int", users)
    scored_df = compute_quantile_scores(
        users_df, "user", metrics, group_size=group_size
    )

    def reference_scores(column_index: int) -> dict[int, int]:
        ranked = sorted(users, key=lambda user: (user[column_index], user[0]))
        return {
            user[0]: min(5, i // (group_size or math.ceil(count / 5)) + 1)
            for i, user in enumerate(ranked)
        }

    assert row_multiset(scored_df) == row_multiset(
        [
            (*user, reference_scores(1)[user[0]], reference_scores(2)[user[0]])
            for user in users
        ]
    )
