"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfkin.sources.store import Snapshot
from shelfkin.sources.tables import stream_landing
from shelfkin.streaming import monitors
from shelfkin.streaming.sinks import (
    CHECKPOINT_DIR,
    append_to_table,
    run_available_now,
    publish_batches,
)
from tests.datasets import make_activity_frame, write_file
from tests.support import collect_tuples


def make_append_job(transform):
    return lambda frames_df, output_dir: append_to_table(
        transform(frames_df), output_dir
    )


def read_parquet_output(snapshot: Snapshot):
    return snapshot.spark.read.parquet(snapshot.folder)


def make_table_reader(name: str):
    return lambda snapshot: snapshot.read(name)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the sink write, so Spark replays the batch."""
    commits_dir = output_dir / CHECKPOINT_DIR / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_failed_batch_publishes_nothing_and_is_retried_on_restart(spark, tmp_path):
    write_file(
        tmp_path / "landing" / "0.parquet",
        "broker_frames",
        [make_activity_frame(1, 1, 1, 5)],
    )
    frames_df = stream_landing(spark, tmp_path / "landing", "broker_frames")

    def append(batch_df, pending):
        pending.append("frames", batch_df)

    def append_then_fail(batch_df, pending):
        append(batch_df, pending)
        raise OSError("disk full")

    with pytest.raises(StreamingQueryException):
        run_available_now(
            publish_batches(
                frames_df,
                tmp_path / "out",
                append_then_fail,
                start=lambda pending: None,
            )
        )
    assert "frames" not in Snapshot.open(spark, tmp_path / "out")
    run_available_now(publish_batches(frames_df, tmp_path / "out", append))
    assert Snapshot.open(spark, tmp_path / "out").read("frames").count() == 1


def test_trending_drops_events_beyond_max_lateness(spark, tmp_path):
    minutes_per_day = 24 * 60
    for seq, (book, minute) in enumerate([(1, 0), (2, 10 * minutes_per_day), (3, 1)]):
        write_file(
            tmp_path / "landing" / f"{seq}.parquet",
            "broker_frames",
            [make_activity_frame(seq, book, 1, 5, minute=minute)],
        )
        frames_df = stream_landing(spark, tmp_path / "landing", "broker_frames")
        run_available_now(
            monitors.trending_books(
                frames_df, tmp_path / "out", max_lateness=timedelta(days=2)
            )
        )
    assert set(
        collect_tuples(
            Snapshot.open(spark, tmp_path / "out").read(monitors.TRENDING_TABLE),
            "book_id",
        )
    ) == {(1,), (2,)}
