"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once, or that end an iteration of a loop, are materialized as Parquet. This truncates
their lineage, protects them against executor loss, and gives the optimizer actual sizes for join planning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfkin.sources import files

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class TableWriter(Protocol):
    """Writes a named table to durable storage and returns a DataFrame that reads it back.

    `compact` enables stronger compression. Use it for large tables of distinct rows; a highly repetitive table
    would compress so well that it would appear small enough to broadcast.
    """

    def __call__(
        self, name: str, rows: DataFrame, compact: bool = False
    ) -> DataFrame: ...


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_folder = files.ManagedFolder(spark, f"file://{tempfile.gettempdir()}")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        app_folder = files.ManagedFolder(spark, checkpoint_dir)
        app_folder.remove_at_exit()
        _application_folders[cache_key] = app_folder.path
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the current scope or the application ends."""
    return files.join(
        _scope_folder.get() or _get_application_folder(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block on exit.

    Long-running jobs use one scope per unit of work. DataFrames that read those tables are invalid after it exits.
    """
    scratch_folder = files.ManagedFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(scratch_folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_folder.remove()


def write_scratch(name: str, rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a scratch table and read it back. This is the `TableWriter` for temporary results."""
    return _write_and_scan(rows, new_scratch_path(rows.sparkSession, name), compact)


def _write_and_scan(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    # Disabling dictionary encoding speeds up the write and keeps repetitive tables from appearing misleadingly small.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd" if compact else None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute `rows` once, write the result to a scratch table, and return a DataFrame that reads it back."""
    return write_scratch("table", rows, compact)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), freeing_shuffles(spark):
        return _write_and_scan(compute(), path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def materialize_with_metrics(
    rows: DataFrame, compact: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics collected during the same write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        compact,
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]
