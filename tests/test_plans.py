"""Tests for the plan helpers and for physical plan properties that matter at scale."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfkin.plans.concurrency import run_concurrently
from shelfkin.plans.ordering import (
    join_top_n_rows,
    running_max,
    running_sum,
    with_global_row_number,
    with_running_aggregates,
)
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import lookup, top_k_per_key
from shelfkin.plans.workspace import materialize, scratch_scope, get_checkpoint_dir
from shelfkin.queries import content, ratings
from tests.support import get_executed_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows in which a third have key 0 and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 500)
    return materialize(spark.range(9_000).select("id", key.alias("key")))


def local_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    assert collect_tuples(
        lookup(skewed, lookup_df, "key", how, rows_per_task=100)
    ) == collect_tuples(skewed.join(lookup_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, no_broadcast):
    joined_df = lookup(
        skewed, spark.range(500).toDF("key"), "key", "left", rows_per_task=50
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9_000 / 5
    )


def test_lookup_detects_hot_keys_from_count_column(skewed, no_broadcast):
    counts_df = materialize(
        skewed.groupBy(F.col("key").cast("int").alias("key")).count()
    )
    joined_df = lookup(skewed, counts_df, "key", counted_in="count", rows_per_task=50)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_tuples(joined_df) == collect_tuples(skewed.join(counts_df, "key"))


def test_lookup_broadcasts_only_tables_known_to_be_small(spark, skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(skewed, spark.range(500).toDF("key"), "key", "left")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        lookup(skewed, spark.range(10**9).toDF("key"), "key", "left")
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert ", 3, Partial" in get_executed_plan(top_k_per_key(skewed, "key", ["id"], 3))


def test_running_aggregates_carry_across_segments(skewed, no_broadcast):
    df = skewed.fillna(-1)
    with_sum_df = with_running_aggregates(
        df, ["id"], {"total": running_sum(F.col("id"))}, ["key"]
    )
    result_df = with_running_aggregates(
        with_sum_df,
        ["id"],
        {"before": running_max(F.col("id"))},
        ["key"],
        include_current=False,
    )
    expected = []
    for key in range(-1, 500):
        ids = sorted(
            i
            for i in range(9_000)
            if (0 if i % 3 == 0 else -1 if i % 10 == 1 else i % 500) == key
        )
        expected += zip(ids, accumulate(ids), [None, *ids])
    assert collect_tuples(result_df, "id", "total", "before") == sorted(expected)


def test_global_row_numbers_have_no_gaps(skewed, no_broadcast):
    assert collect_tuples(
        with_global_row_number(skewed, [F.desc("id")]), "position", "id"
    ) == [(n, 9_000 - n) for n in range(1, 9_001)]


def test_join_top_n_rows_applies_per_row_limit(spark):
    limits_df = spark.createDataFrame(
        [("none", 0), ("some", 33), ("all", 500)], "name string, n_leading long"
    )
    joined_df = join_top_n_rows(limits_df, spark.range(1, 101).toDF("position"))
    assert collect_tuples(
        joined_df.groupBy("name").agg(F.count("*"), F.max("position"))
    ) == [("all", 100, 100), ("some", 33, 33)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_files = local_files(materialize(spark.range(5)))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: local_files(materialize(spark.range(5)))
        )
    assert all(
        path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        for path in unscoped_files + scoped_files
    )
    assert all(path.exists() for path in unscoped_files)
    assert not any(path.exists() for path in scoped_files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )


def test_ratings_scan_prunes_columns_and_pushes_down_filters(spark, folders):
    plan = get_executed_plan(ratings.rating_cells(spark, folders["sample"]))
    assert "IsNotNull(book_id)" in plan
    assert "status" not in plan


def test_tfidf_plan_has_no_python_udfs(spark, folders):
    assert not any(
        keyword in get_executed_plan(content.tfidf_vectors(spark, folders["sample"]))
        for keyword in ("Python", "Arrow")
    )


def test_input_of_unknown_size_uses_shuffle_partition_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (2,)]), "id long"
    )
    assert (
        n_partitions
        <= repartition_for_compute(unknown_size_df, "id").rdd.getNumPartitions()
        < n_partitions + n_cores
    )
    assert (
        repartition_for_compute(spark.range(2), "id").rdd.getNumPartitions() == n_cores
    )
