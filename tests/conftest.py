from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martsmith.session import build_session
from martsmith.sources.warehouse import Warehouse
from tests.building import SourceTables, override_conf
from tests.tangled import add_fuzzed_tables

pytest.register_assert_rewrite("tests.comparison")


def pytest_make_parametrize_id(argname: str) -> str | None:
    return "sql" if argname == "statement" else None


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sample tables", "tangled tables"])
def any_data_dir(request, spark, data_dir, tmp_path_factory) -> str:
    """Run a test on the sample tables, and on small fuzzed tables with ties, nulls and malformed values."""
    if request.param == "sample tables":
        return data_dir
    fuzzed_tables = SourceTables(tmp_path_factory.mktemp("tangled"))
    add_fuzzed_tables(fuzzed_tables, seed=3)
    return fuzzed_tables.dir


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Size tasks for eight rows and disable auto-broadcast joins, so that small inputs use the large-scale plans."""
    overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_conf(spark, overrides):
        yield


@pytest.fixture(params=["simple plan", "spread-out plan"])
def either_plan(request) -> None:
    """Run a test once with the default task size and once with `tiny_tasks`."""
    if request.param == "spread-out plan":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def sources(spark, tmp_path) -> SourceTables:
    return SourceTables(tmp_path / "sources")
