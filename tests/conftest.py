"""Shared test fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfkin.session import get_session
from tests.datasets import make_edge_case_tables, make_single_row_tables, write_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        # On tables this small, the optimizing JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", settings)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to get the query plans used for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each test dataset name to the folder that holds its input tables."""
    datasets = {
        "awkward": make_edge_case_tables(),
        "single": make_single_row_tables(),
        "empty": {},
    }
    paths = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }
    return paths | {"sample": data_folder("sf0.01")}
