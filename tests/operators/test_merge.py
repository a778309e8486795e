import pytest

from martsmith.operators.merge import (
    merge_additive,
    insert_absent,
    upsert_earliest,
    replace_groups,
    replace_where,
    upsert,
)
from martsmith.operators.surrogates import with_surrogate_ids
from martsmith.sources.layout import TableLayout
from martsmith.sources.table import LOADS_PER_SIZE_TIER
from tests.building import row_multiset, make_df, override_conf


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "key bigint, version bigint, value string", values
    ).coalesce(1)


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


def test_upsert_keeps_latest_row_and_is_idempotent(table, rows, either_plan):
    upsert(table, rows((1, 5, "a"), (2, 5, "b")), ["key"], ["version"])
    for _ in range(2):
        upsert(
            table,
            rows((1, 4, "stale"), (2, 6, None), (3, 1, "c")),
            ["key"],
            ["version"],
        )
        assert row_multiset(table.read()) == row_multiset(
            [(1, 5, "a"), (2, 6, None), (3, 1, "c")]
        )


def test_compaction_rewrites_only_files_with_changed_keys(table, rows, tiny_tasks):
    table.append(rows((1, 1, "a"), (9, 1, "b")))
    unchanged_files = set(table.read().inputFiles())
    table.append(rows((4, 1, "c"), (5, 1, "d")))
    upsert(table, rows((5, 2, "e")), ["key"], ["version"])
    assert table.pending and not table.superseded_files()
    upsert(table, rows((6, 1, "f")), ["key"], ["version"])
    assert unchanged_files < set(table.read().inputFiles())
    assert not table.pending and len(table.superseded_files()) == 2
    assert row_multiset(table.read(), "value") == row_multiset(
        ["a", "b", "c", "e", "f"]
    )


def test_small_batches_of_scattered_keys_preserve_base_files_and_add_few_deltas(
    spark, warehouse, table
):
    def to_unit_counts(keys_df):
        return keys_df.selectExpr("md5(string(id)) AS key", "1L AS total")

    with override_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        merge_additive(table, to_unit_counts(spark.range(30_000)), ["key"])
        base_files = set(table.read().inputFiles())
        for batch in range(20):
            merge_additive(
                table,
                to_unit_counts(spark.range(batch % 2, 30_000, 1_000, numPartitions=1)),
                ["key"],
            )
            assert 0 < len(table.pending) <= 2 * LOADS_PER_SIZE_TIER
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.pending) <= LOADS_PER_SIZE_TIER
    )
    assert row_multiset(warehouse.read("things"), "total") == {(1,): 29_940, (11,): 60}


def test_upsert_earliest_keeps_earliest_version_even_if_it_arrives_late(
    table, rows, either_plan
):
    upsert_earliest(
        table, rows((1, 5, "a"), (1, 6, "b"), (2, 7, "c")), ["key"], "version"
    )
    upsert_earliest(
        table, rows((1, 8, "d"), (2, 3, "e"), (3, 9, "f")), ["key"], "version"
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, 5, "a"), (2, 3, "e"), (3, 9, "f")]
    )


def test_insert_absent_skips_existing_keys(table, rows):
    insert_absent(table, rows((1, 1, "a")), ["key"])
    insert_absent(table, rows((1, 2, "b"), (2, 2, "c"), (2, 2, "C")), ["key"])
    assert row_multiset(table.read()) == row_multiset(
        [(1, 1, "a"), (2, 2, "c"), (2, 2, "C")]
    )


def test_merge_additive_drops_keys_that_sum_to_zero(table, rows, either_plan):
    merge_additive(table, rows((1, 2), (1, 3), (2, 1)).drop("value"), ["key"])
    merge_additive(table, rows((1, 1), (2, -1), (3, 4)).drop("value"), ["key"])
    assert row_multiset(table.read()) == row_multiset([(1, 6), (3, 4)])


@pytest.mark.parametrize(
    "layout", [TableLayout(), TableLayout(partition_by=["version"])]
)
def test_replace_where_deletes_matching_rows_without_replacements(
    warehouse, rows, layout
):
    table = warehouse.table("days", layout)
    table.append(rows((1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, None, "d")))
    replace_where(table, "version >= 2", rows((5, 2, "e")))
    assert row_multiset(warehouse.read("days")) == row_multiset(
        [(1, 1, "a"), (4, None, "d"), (5, 2, "e")]
    )


def test_replace_groups_removes_stale_rows(spark, table, rows):
    table.append(rows((1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")))
    replace_groups(table, make_df(spark, "key bigint", [(1,), (3,)]), rows((1, 3, "e")))
    assert row_multiset(table.read()) == row_multiset([(1, 3, "e"), (2, 1, "c")])


def test_surrogate_ids_are_unique_and_stable_across_loads(spark, table):
    def load(count: int) -> dict[int, int]:
        table.replace(
            with_surrogate_ids(spark.range(count).toDF("member"), table, ["member"])
        )
        return dict(table.read().select("member", "id").collect())

    first, second = load(3_000), load(9_000)
    assert first.items() <= second.items()
    assert len(set(second.values())) == 9_000
