import random

import pytest

from martsmith.operators.columns import with_columns
from martsmith.operators.latest import first_per_key, latest_per_key
from martsmith.operators.skew import (
    fan_out_join,
    find_hot_keys,
    lookup_join,
    with_group_aggregates,
)
from tests.building import row_multiset, make_df, get_physical_plan, override_conf


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and a sixth have a null key."""
    rng = random.Random(1)
    keys = [7] * 200 + [None] * 100 + [rng.randrange(100, 400) for _ in range(300)]
    return make_df(
        spark, "key bigint, fact bigint", [(key, n) for n, key in enumerate(keys)]
    )


def largest_task_share(df) -> float:
    with override_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = row_multiset(df, "spark_partition_id()")
    return max(partition_sizes.values()) / partition_sizes.total()


def test_find_hot_keys_returns_keys_exceeding_task_size(facts, tiny_tasks):
    assert row_multiset(find_hot_keys(facts, ["key"])) == row_multiset(
        [(7, 200), (None, 100)]
    )
    assert find_hot_keys(facts, ["fact"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, facts, tiny_tasks, how):
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(7, "a"), (7, "b"), (None, "c"), (150, "d"), (999, "e")],
    )
    assert row_multiset(lookup_join(facts, lookup_df, ["key"], how)) == row_multiset(
        facts.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, facts, tiny_tasks):
    lookup_df = make_df(spark, "key bigint, name string", [(7, "a")])
    assert largest_task_share(facts.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(facts, lookup_df, ["key"], "left")) < 1 / 4


def test_lookup_join_spreads_exact_duplicates_across_partitions(spark, tiny_tasks):
    duplicates_df = spark.range(6_400, numPartitions=64).selectExpr(
        "id DIV 10000 AS key"
    )
    assert (
        largest_task_share(
            lookup_join(duplicates_df, make_df(spark, "key bigint", [(0,)]), ["key"])
        )
        < 1 / 2
    )


def test_small_batch_prunes_large_lookup_table_before_shuffle(spark, facts):
    lookup_df = spark.range(100, 5_000_000).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = lookup_join(facts, lookup_df, ["key"], "left")
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        facts, "key", "fact", "if(key >= 100, key * 2, NULL)"
    )


def test_fan_out_join_handles_skew_on_both_sides(facts, tiny_tasks):
    right_df = facts.where("fact % 3 = 0").toDF("key", "other")
    joined_df = fan_out_join(facts, right_df, ["key"])
    assert row_multiset(joined_df) == row_multiset(facts.join(right_df, "key"))
    assert largest_task_share(joined_df) < 1 / 3


def test_group_aggregates_match_window_functions(facts, either_plan):
    expected_df = with_columns(
        facts,
        size="count(*) OVER (PARTITION BY key)",
        least="min(fact) OVER (PARTITION BY key)",
    )
    assert row_multiset(
        with_group_aggregates(facts, ["key"], size="count(*)", least="min(fact)")
    ) == row_multiset(expected_df)


def test_first_and_latest_per_key_sort_nulls_first_and_preserve_null_values(spark):
    rows = [
        (1, None, 9, "a"),
        (1, 5, 1, "b"),
        (1, 5, 2, None),
        (None, 1, 1, "d"),
        (None, 1, 1, "d"),
    ]
    log_df = make_df(spark, "key int, time int, id int, value string", rows)
    assert row_multiset(
        latest_per_key(log_df, ["key"], ["time", "id"])
    ) == row_multiset([rows[2], rows[3]])
    assert row_multiset(first_per_key(log_df, ["key"], ["time", "id"])) == row_multiset(
        [rows[0], rows[3]]
    )
    assert "partial_max_by" in get_physical_plan(
        latest_per_key(log_df, ["key"], ["time"])
    )
