import pytest

from martsmith.operators.incremental import (
    LoadState,
    compute_batch_ends,
    copy_in_batches,
    select_first_batches,
    get_increment,
)
from tests.building import row_multiset, make_df

FEEDS_SCHEMA = "feed string, id bigint"


def test_increment_starts_after_watermark_committed_with_data(spark, warehouse):
    table = warehouse.table("copy")
    source_df = make_df(spark, "id bigint", [(-5,), (0,), (8,)])
    for source_filter, expected in (("id < 8", [(-5,), (0,)]), ("true", [(8,)])):
        increment = get_increment(table, source_df.where(source_filter), "id")
        assert row_multiset(increment.rows) == row_multiset(expected)
        table.append(increment.rows, increment.progress)
    assert get_increment(warehouse.table("copy"), source_df, "id") is None


def test_batch_never_splits_rows_with_equal_offsets(spark, either_plan):
    pending_df = make_df(
        spark, FEEDS_SCHEMA, [("a", 1), *[("a", 2)] * 30, ("a", 3), ("a", 4), ("b", 9)]
    )
    assert row_multiset(
        select_first_batches(pending_df, "feed", "id", [1, 2, 100]),
        "batch_limit",
        "feed",
        "batch_end",
    ) == {
        (1, "a", 1): 1,
        (2, "a", 2): 31,
        (100, "a", 4): 33,
        **{(limit, "b", 9): 1 for limit in (1, 2, 100)},
    }


def test_first_batch_of_large_backlog_has_exact_size(spark, tiny_tasks):
    pending_df = spark.range(200_000).selectExpr(
        "if(id % 50 = 0, 'rare', 'busy') AS feed", "id * id AS id"
    )
    for limit in (1, 150, 3_000):
        assert row_multiset(
            select_first_batches(pending_df, "feed", "id", [limit]), "feed"
        ) == {("rare",): limit, ("busy",): limit}


def test_batch_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        compute_batch_ends(make_df(spark, FEEDS_SCHEMA, []), "feed", "id", [0])


def test_interrupted_copy_resumes_after_last_committed_batch(spark, warehouse):
    rows = [
        ("a", -1),
        ("a", 0),
        ("a", 7),
        ("a", 2**40),
        ("a", 2**41),
        ("a", 2**42),
        ("it's b", 3),
    ]
    written_batches = []

    def run_copy(write_batch) -> int:
        state = LoadState(warehouse.table("state"))
        return copy_in_batches(
            make_df(spark, FEEDS_SCHEMA, rows),
            state,
            write_batch,
            "feed",
            "id",
            start=-1,
            batch_rows=2,
        )

    def write_once_then_fail(batch_df) -> None:
        if written_batches:
            raise OSError("power cut")
        written_batches.append(row_multiset(batch_df))

    with pytest.raises(OSError):
        run_copy(write_once_then_fail)
    assert row_multiset(warehouse.read("state")) == row_multiset(
        [("a", "7"), ("it's b", "3")]
    )
    assert (
        run_copy(lambda batch_df: written_batches.append(row_multiset(batch_df))) == 2
    )
    assert written_batches == [
        row_multiset([rows[1], rows[2], rows[6]]),
        row_multiset(rows[3:5]),
        row_multiset(rows[5:6]),
    ]
    assert run_copy(write_once_then_fail) == 0


def test_copy_completes_when_batch_count_exceeds_planning_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("martsmith.operators.incremental.PLANNED_ENDS", 3)
    rows = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2)]
    written_rows = []
    state = LoadState(warehouse.table("state"))
    copy_in_batches(
        make_df(spark, FEEDS_SCHEMA, rows),
        state,
        lambda batch_df: written_rows.extend(batch_df.collect()),
        "feed",
        "id",
        0,
        1,
    )
    assert row_multiset(written_rows) == row_multiset(rows)
