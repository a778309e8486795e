from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from martsmith.parallel import run_concurrently
from martsmith.sizing import collect_bounded, is_auto_broadcastable, fits_single_task
from martsmith.sources.scratch import (
    IterationCheckpointer,
    materialize,
    get_checkpoint_dir,
    scratch_scope,
)


def test_materialize_writes_stable_snapshot_to_checkpoint_dir(spark):
    df = materialize(spark.range(3).selectExpr("current_timestamp() AS now"), "clock")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert df.select("now").collect() == df.select("now").collect()


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    tables = [materialize(spark.range(1), "before")]
    with scratch_scope(spark):
        tables += run_concurrently(spark, lambda: materialize(spark.range(1), "during"))
    tables.append(materialize(spark.range(1), "after"))
    assert [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ] == [True, False, True]


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer("doubling")
    first_df = checkpointer.materialize(spark.range(1, 2))
    second_df = checkpointer.materialize(first_df.selectExpr("2 * id AS id"))
    assert (
        second_df.first().id == 2
        and not Path(urlparse(first_df.inputFiles()[0]).path).exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_size_checks_detect_large_filtered_input(spark):
    large_df = spark.range(10**12).where("id % 2 = 0")
    assert fits_single_task(spark.range(10)) and is_auto_broadcastable(spark.range(10))
    assert not fits_single_task(large_df) and not is_auto_broadcastable(large_df)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), at_most=5)) == 5
    with pytest.raises(ValueError):
        collect_bounded(spark.range(6), at_most=5)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
