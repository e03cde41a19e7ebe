"""Tests for shuffle file and session config cleanup after materializing a result."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfkin.plans.workspace import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    materialize_result,
)


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def test_result_is_readable_after_shuffle_cleanup(spark):
    def compute():
        counts_df = materialize(
            spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
        )
        return counts_df.groupBy("count").agg(F.sum("digit").alias("digits"))

    existing_files = list_shuffle_files(spark)
    result_df = materialize_result(spark, compute)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files(spark) <= existing_files
    assert [tuple(row) for row in result_df.collect()] == [(100, 45)]


def test_failed_materialization_restores_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with pytest.raises(ZeroDivisionError):
        materialize_result(spark, lambda: spark.range(1 // 0))
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value
