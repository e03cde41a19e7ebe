"""Test adjacent rows across range partitions, Bloom filter joins, and groups that span Arrow batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfkin.llm.adjacency import to_sort_key, with_adjacent_rows
from shelfkin.llm.batches import map_groups
from shelfkin.llm.joins import bloom_left_join, apply_bloom_filter
from shelfkin.plans.workspace import materialize
from tests.llm.corpus import collect_multiset
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "n_rows, cyclic", [(1, True), (2, True), (5, False), (900, True), (900, False)]
)
def test_finds_adjacent_rows_with_at_most_one_shuffle(spark, n_rows, cyclic):
    ids = list(range(-3, n_rows - 3))
    keyed_df = spark.range(-3, n_rows - 3).withColumn("key", to_sort_key(F.col("id")))
    result_df = with_adjacent_rows(keyed_df, "key", ["id"], cyclic=cyclic)
    padded_ids = [ids[-1] if cyclic else None, *ids, ids[0] if cyclic else None]
    assert collect_multiset(result_df, "previous.id", "id", "next.id") == dict.fromkeys(
        zip(padded_ids, padded_ids[1:], padded_ids[2:]), 1
    )
    assert get_executed_plan(result_df).count("Exchange") <= 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcast
):
    df = spark.range(20_000)
    lookup_df = materialize(
        spark.range(0, 20_000, 20).withColumn("mark", F.col("id") + 1)
    )
    assert 1000 <= apply_bloom_filter(df, lookup_df, ["id"]).count() < 1400
    assert collect_multiset(bloom_left_join(df, lookup_df, ["id"])) == {
        (n, None if n % 20 else n + 1): 1 for n in range(20_000)
    }


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(table: pa.Table) -> list[pa.RecordBatch]:
        return table.group_by("key").aggregate([("key", "count")]).to_batches()

    df = (
        spark.range(50_000)
        .select(F.floor(F.log2(F.col("id") + 1)).alias("key"))
        .repartition(1)
    )
    assert collect_multiset(
        map_groups(df, ["key"], "key long, key_count long", count_by_key)
    ) == collect_multiset(df.groupBy("key").count())
