"""Partition counts and broadcast decisions based on optimizer size estimates, which do not trigger a Spark job."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK = 32 << 20
# Compressed input per task for operations that greatly expand their input.
BYTES_PER_HEAVY_TASK = 8 << 20
# Cap the tasks per stage to avoid overloading the scheduler.
MAX_TASKS = 500_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for a scan but far too high after a join."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables."""
    leaves = _get_optimized_plan(df).collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Tell whether the table's size is known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


@contextmanager
def broadcasts_within(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the broadcast join threshold at `n_bytes`. A lower session threshold still applies."""
    original_value = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    threshold = _get_sql_conf(spark.range(0)).autoBroadcastJoinThreshold()
    spark.conf.set(BROADCAST_THRESHOLD_KEY, min(threshold, n_bytes))
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, original_value)


def ensure_min_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a stream, or a scan too small to use every core, before expensive per-row work."""
    if df.isStreaming:
        # Omit the partition count so that Spark can adapt it to each micro-batch.
        return df.repartition(unique_key)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, unique_key)
        if get_input_size_bytes(df) < n_cores * BYTES_PER_TASK
        else df
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before work that is far more expensive than its input size suggests.

    Adaptive execution would use too few partitions. This uses at least one per core and scales with the input size.
    If the size is unknown, Spark reports it as effectively infinite, so the session's shuffle partition count is used.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    sql_conf = _get_sql_conf(df)
    n_bytes = get_input_size_bytes(df)
    is_size_known = n_bytes < sql_conf.defaultSizeInBytes()
    n_tasks = (
        n_bytes / BYTES_PER_HEAVY_TASK
        if is_size_known
        else sql_conf.numShufflePartitions()
    )
    tasks_per_core = max(ceil(n_tasks / n_cores), 1)
    return df.repartition(min(tasks_per_core * n_cores, MAX_TASKS), *keys)


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
