"""Tests for atomic snapshot publishing and keyed upserts."""

import pytest
from pyspark.sql import functions as F
from shelfkin.sources.incremental import KeyedTable, append_batch
from shelfkin.sources.store import PendingSnapshot, Snapshot, publish_table
from tests.support import collect_tuples


def test_pending_snapshot_is_invisible_until_published(spark, tmp_path):
    original_df = publish_table(spark.range(2), tmp_path, "a")
    pending = PendingSnapshot.open(spark, tmp_path)
    pending.write("a", spark.range(3))
    pending.write("b", spark.range(4))
    before = Snapshot.open(spark, tmp_path)
    assert (before.read("a").count(), "b" in before) == (2, False)
    pending.publish()
    after = Snapshot.open(spark, tmp_path)
    assert (after.read("a").count(), after.read("b").count(), original_df.count()) == (
        3,
        4,
        2,
    )


def test_publish_fails_after_concurrent_commit(spark, tmp_path):
    stale_writer = PendingSnapshot.open(spark, tmp_path)
    stale_writer.write("a", spark.range(1))
    publish_table(spark.range(2), tmp_path, "a")
    with pytest.raises(FileExistsError):
        stale_writer.publish()
    assert Snapshot.open(spark, tmp_path).read("a").count() == 2


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'lists'"):
        Snapshot.open(spark, tmp_path / "nowhere").read("lists")


def test_upsert_keeps_latest_row_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable("t", ("key",), lambda: F.col("time"), max_batches=2)
    pending = PendingSnapshot.open(spark, tmp_path)
    expected = {}
    for batch in (
        [(1, 5), (2, 1)],
        [(1, 3), (3, 1)],
        [(2, 2)],
        [(2, 2), (1, 4)],
        [(3, 9)],
    ):
        table.upsert(pending, spark.createDataFrame(batch, "key long, time long"))
        expected |= {key: max(time, expected.get(key, 0)) for key, time in batch}
        assert collect_tuples(table.read(pending)) == sorted(expected.items())
        assert len(pending.parts["t"]) <= 2


def test_appended_batches_are_compacted(spark, tmp_path):
    for batch_id in range(11):
        pending = PendingSnapshot.open(spark, tmp_path)
        append_batch(pending, "t", spark.range(batch_id, batch_id + 1), fan_in=3)
        pending.publish()
    snapshot = Snapshot.open(spark, tmp_path)
    assert (snapshot.version, len(snapshot.parts["t"])) == (11, 3)
    assert collect_tuples(snapshot.read("t")) == [(batch_id,) for batch_id in range(11)]
