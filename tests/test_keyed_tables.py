"""Tests for reading a keyed table after many upserts."""

from pyspark.sql import functions as F

from shelfkin.sources.incremental import KeyedTable
from shelfkin.sources.store import PendingSnapshot
from tests.support import get_shuffle_write_bytes


def test_read_whole_returns_latest_rows_with_single_shuffle_of_base_table(
    spark, no_broadcast, tmp_path
):
    table = KeyedTable("values", ("id",), lambda: F.col("version"))
    pending_snapshot = PendingSnapshot.open(spark, str(tmp_path))
    for version, id_range in (
        (2, (0, 20_000)),
        (1, (0, 10)),
        (3, (19_990, 20_010)),
        (4, (20_005, 20_020)),
    ):
        table.upsert(
            pending_snapshot,
            spark.range(*id_range).selectExpr(
                "id", f"{version} version", f"hash(id, {version}) value"
            ),
        )
    full_scan_df = table.read_whole(pending_snapshot)
    baseline_df = table.read(pending_snapshot)
    rows = sorted(full_scan_df.collect())
    assert rows == sorted(baseline_df.collect())
    assert [row.version for row in rows] == [2] * 19_990 + [3] * 15 + [4] * 15
    assert get_shuffle_write_bytes(full_scan_df) < get_shuffle_write_bytes(baseline_df)
