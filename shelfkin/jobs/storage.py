"""Garbage collection of data left behind by updates: superseded tables, models and lists, and cleared messages."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.jobs.library import seed_library
from shelfkin.jobs.queues import check_messages
from shelfkin.jobs.updates import apply_updates
from shelfkin.operators.calls import CLEAR
from shelfkin.operators.messages import ACTIVITY_QUEUE, CATALOG_QUEUE
from shelfkin.sources import files, logs
from shelfkin.sources.delimited import CATALOG_LAYOUT, RATINGS_LAYOUT
from shelfkin.sources.store import Snapshot, remove_part_if_owned
from shelfkin.sources.tables import stream_landing
from shelfkin.streaming.ingest import receive_messages
from shelfkin.streaming.sinks import run_available_now

RUN_REPORT_SCHEMA = (
    "run_no int, dataset string, n_waiting long, n_rows long, n_versions int"
)


def find_superseded_parts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a part-to-path mapping of the published parts that the latest snapshot no longer needs.

    Candidates come only from manifests, so the result never includes a running job's parts or unrelated files.
    """
    cursor = logs.open_cursor(spark, folder)
    latest = Snapshot.open(spark, folder)
    live_parts = set()
    for name, parts in latest.parts.items():
        live_parts.update(parts[logs.n_cleared_parts(latest, cursor, name) :])
    snapshots = (
        Snapshot.open(spark, folder, version)
        for version in range(1, latest.version + 1)
    )
    written_parts = {part for snapshot in snapshots for part in snapshot.written}
    paths = {
        part: files.join(folder, part) for part in sorted(written_parts - live_parts)
    }
    return {part: path for part, path in paths.items() if files.exists(spark, path)}


def delete_superseded_parts(spark: SparkSession, folder: str) -> list[str]:
    """Delete the superseded parts written by this process and return the paths of the remaining ones.

    Only call this when no job is reading an earlier version. Parts written by other runs must be deleted manually.
    """
    return [
        path
        for part, path in find_superseded_parts(spark, folder).items()
        if not remove_part_if_owned(part)
    ]


def replay_updates(
    frames: DataFrame,
    cutoffs: Sequence[datetime],
    initial_folder: str,
    service_folder: str,
) -> DataFrame:
    """Replay recorded frames into a new service in batches split by arrival time, and report on each update.

    Each run inspects the queues, applies and clears the messages, and deletes superseded parts. The first and last
    runs receive no frames. The report counts pending messages, stored rows and stored versions per run and table.
    """
    spark = frames.sparkSession
    received_at = F.col("received_at")
    landing_dir, log_dir, data_dir, inspections_dir = (
        files.join(service_folder, name)
        for name in ("landing", "log", "data", "inspections")
    )
    batches = [
        frames.filter(
            (received_at >= start if start else F.lit(True))
            & (received_at < end if end else F.lit(True))
        )
        for start, end in pairwise([None, *sorted(cutoffs), None])
    ]
    seed_library(spark, initial_folder, data_dir)
    report_rows = []
    for run_no, batch in enumerate([None, *batches, None]):
        if batch is not None:
            batch.write.mode("append").parquet(landing_dir)
            run_available_now(
                receive_messages(
                    stream_landing(spark, landing_dir, "broker_frames"), log_dir
                )
            )
        pending_counts = dict(
            check_messages(spark, log_dir, inspections_dir)
            .select("queue", "n_messages")
            .collect()
        )
        tables = apply_updates(spark, log_dir, data_dir, CLEAR)
        for folder in (log_dir, data_dir, inspections_dir):
            delete_superseded_parts(spark, folder)
        for layout, queue in (
            (CATALOG_LAYOUT, CATALOG_QUEUE),
            (RATINGS_LAYOUT, ACTIVITY_QUEUE),
        ):
            stored_versions = [
                files.list_names(spark, files.join(data_dir, name))
                for name in (layout.table, layout.files)
            ]
            n_rows = tables.read(layout.table).count()
            report_rows.append(
                (
                    run_no,
                    layout.dataset,
                    pending_counts[queue],
                    n_rows,
                    max(map(len, stored_versions)),
                )
            )
    return spark.createDataFrame(report_rows, RUN_REPORT_SCHEMA)
