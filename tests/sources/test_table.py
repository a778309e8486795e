from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from martsmith.sources.layout import TableLayout
from martsmith.sources.table import LOADS_PER_SIZE_TIER
from martsmith.sources.warehouse import Warehouse
from tests.building import row_multiset, make_df, override_conf, fail_before_commit


def test_failure_before_commit_leaves_rows_and_progress_unchanged(spark, warehouse):
    warehouse.table("numbers").append(spark.range(2), {"id": 1})
    with fail_before_commit("numbers"):
        warehouse.table("numbers").replace(spark.range(5, 9), {"id": 8})
    assert row_multiset(warehouse.read("numbers")) == row_multiset([(0,), (1,)])
    assert warehouse.table("numbers").progress == {"id": 1}


def test_concurrent_write_from_stale_version_fails(spark, warehouse):
    first_writer = warehouse.table("numbers")
    second_writer = warehouse.table("numbers")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert warehouse.read("numbers").count() == 1


def test_new_table_handle_resolves_latest_version(spark, warehouse):
    for version in range(10):
        assert warehouse.table("numbers").version == version
        warehouse.table("numbers").append(spark.range(0))


def test_layout_repartitions_only_if_every_task_spans_many_partitions(
    spark, tiny_tasks
):
    layout = TableLayout(partition_by=["day"])
    df = spark.range(10_000, numPartitions=4)
    assert layout.fitted_to(df.selectExpr("id % 100 AS day")).regroup
    assert not layout.fitted_to(df.selectExpr("id DIV 100 AS day")).regroup


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (row_multiset(snapshot_df), row_multiset(table.read())) == (
        row_multiset([(0,), (1,), (2,)]),
        row_multiset([(10,), (11,), (12,)]),
    )


def test_table_raises_on_read_before_first_load_and_on_schema_mismatch(
    spark, warehouse
):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_compaction_preserves_rows_and_supersedes_small_files(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "with space")).table("numbers")
    for start in range(3):
        table.append(spark.range(start, start + 1, numPartitions=1))
    table.compact()
    assert len(table.superseded_files()) == 3
    for file in table.superseded_files():
        Path(file).unlink()
    assert row_multiset(table.read()) == row_multiset([(0,), (1,), (2,)])
    assert len(table.read().inputFiles()) == 1


def test_small_appends_are_compacted_automatically(spark, warehouse):
    table = warehouse.table("numbers")
    for start in range(LOADS_PER_SIZE_TIER + 1):
        table.append(spark.range(start, start + 1, numPartitions=1))
    assert (
        len(table.read().inputFiles()) == 2 and table.version == LOADS_PER_SIZE_TIER + 1
    )
    assert row_multiset(warehouse.read("numbers")) == row_multiset(
        spark.range(LOADS_PER_SIZE_TIER + 1)
    )


def test_refresh_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, warehouse):
    layout = TableLayout(partition_by=["kind"])
    with override_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.refresh(
            "plain", make_df(spark, "kind string, n int", [("old", 1)]), layout
        )
        refreshed_df = warehouse.refresh(
            "plain",
            make_df(spark, "kind string, n int", [("007", 2), (None, 3)]),
            layout,
        )
    assert row_multiset(refreshed_df) == row_multiset([("007", 2), (None, 3)])


def test_refresh_lists_only_published_files_not_staged_files(spark, warehouse):
    rows = [("a", 1), ("a", 1), (None, None)]
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as parquet_spy:
        refreshed_df = warehouse.refresh(
            "plain",
            make_df(spark, "kind string, n int", rows),
            TableLayout(partition_by=["kind"]),
        )
    assert [call.args[1] for call in parquet_spy.call_args_list] == [
        warehouse.path("plain")
    ]
    assert row_multiset(refreshed_df) == row_multiset(rows)


def test_publish_overwrites_only_run_date_partition(spark, warehouse):
    for day, row_count in ((1, 1), (2, 5), (2, 2)):
        warehouse.publish("mart", date(2022, 6, day), spark.range(row_count))
    assert row_multiset(warehouse.read("mart"), "day(date)") == {(1,): 1, (2,): 2}


def test_refresh_preserves_existing_data_on_write_or_validation_failure(
    spark, warehouse
):
    warehouse.refresh("mart", spark.range(2))
    with pytest.raises(Exception, match="bad row"):
        warehouse.refresh(
            "mart",
            spark.range(5).selectExpr("if(id = 3, raise_error('bad row'), id) AS id"),
        )
    with pytest.raises(ZeroDivisionError), warehouse.edition() as edition:
        assert 1 / edition.refresh("mart", spark.range(0)).count()
    assert row_multiset(warehouse.read("mart")) == row_multiset([(0,), (1,)])
    assert not any(Path(warehouse.path("_drafts")).iterdir())
