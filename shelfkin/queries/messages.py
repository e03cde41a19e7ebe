"""Queries that decode, log, inspect and apply broker messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.numbers import nan_to_null
from shelfkin.jobs import queues, storage, updates
from shelfkin.jobs.library import read_library, seed_library, stored_table
from shelfkin.operators.calls import CLEAR, message_fates
from shelfkin.operators.catalog import clean_catalog
from shelfkin.operators.merge import merge_distinct
from shelfkin.operators.messages import (
    QUEUES,
    to_catalog_rows,
    decode_frames,
    to_rating_rows,
)
from shelfkin.operators.rating_model import RatingModel
from shelfkin.plans.workspace import materialize, new_scratch_path
from shelfkin.queries.inputs import messages
from shelfkin.sources.delimited import CATALOG_LAYOUT, RATINGS_LAYOUT
from shelfkin.sources.store import Snapshot
from shelfkin.sources.tables import read_table, stream_table
from shelfkin.streaming import ingest
from shelfkin.streaming.sinks import run_available_now

WEEKLY_CUTOFFS = [datetime(2024, 3, day, tzinfo=UTC) for day in (11, 18, 25)]


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frame's decoded title and fields, or the reason it could not be decoded."""
    decoded = decode_frames(read_table(spark, folder, "broker_frames"))
    return decoded.select("seq", "queue", "outcome", "title", "fields")


def elements_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert a backlog of catalog messages to typed catalog rows."""
    return to_catalog_rows(messages(spark, folder))


def activities_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Convert a backlog of activity messages to typed rating rows."""
    return to_rating_rows(messages(spark, folder))


def merge_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Preview merging the messages into the catalog, returning distinct rows with occurrence counts per source."""
    new_books = materialize(elements_from_messages(spark, folder))
    return merge_distinct(read_table(spark, folder, "books"), new_books).drop(
        "first_seq", "seq"
    )


def merge_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Preview merging the messages into the ratings, returning distinct rows with occurrence counts per source."""
    new_ratings = materialize(activities_from_messages(spark, folder))
    return merge_distinct(read_table(spark, folder, "ratings"), new_ratings).drop(
        "first_seq", "seq"
    )


def receive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all broker frames and return the logged messages."""
    return ingest.logged_messages(
        Snapshot.open(spark, _build_received_log(spark, folder))
    )


def check_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pending messages in each queue at every recorded inspection."""
    calls = read_table(spark, folder, "service_calls")
    return queues.replay_inspections(
        calls,
        _build_received_log(spark, folder),
        new_scratch_path(spark, "inspections"),
    )


def consume_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages still pending after the recorded service calls have consumed theirs."""
    return queues.Backlog.open(spark, _build_consumed_log(spark, folder)).messages()


def pending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pending messages per queue after all recorded calls, without consuming them. Empty queues report 0."""
    summary = queues.check_messages(
        spark,
        _build_consumed_log(spark, folder),
        new_scratch_path(spark, "inspections"),
    )
    return summary.drop("call_id", "cleared")


def apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all messages and return the union of the stored catalog and ratings."""
    snapshot = updates.apply_updates(
        spark,
        _build_received_log(spark, folder),
        new_scratch_path(spark, "data"),
        CLEAR,
        folder,
    )
    catalog, ratings = (
        stored_table(snapshot, layout, folder).select(
            F.lit(layout.dataset).alias("dataset"), *layout.columns
        )
        for layout in (CATALOG_LAYOUT, RATINGS_LAYOUT)
    )
    combined_df = catalog.withColumnRenamed("id", "book_id").unionByName(
        ratings, allowMissingColumns=True
    )
    # If there were no messages, nothing was written and the tables still contain duplicates.
    return (
        combined_df
        if snapshot.version
        else combined_df.withColumn("rating", nan_to_null(F.col("rating"))).distinct()
    )


def update_and_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's title, tags and rating statistics after restarting from only the updated data folder."""
    data_folder = new_scratch_path(spark, "data")
    updates.apply_updates(
        spark, _build_received_log(spark, folder), data_folder, CLEAR, folder
    )
    seed_library(spark, folder, data_folder)
    books, ratings = read_library(spark, data_folder)
    catalog = clean_catalog(books).withColumnRenamed("id", "book_id")
    return catalog.join(RatingModel.fit(ratings).norms, "book_id", "full")


def rolling_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Report pending messages, stored rows and stored versions for a month of weekly updates and two no-op updates."""
    frames = read_table(spark, folder, "broker_frames")
    return storage.replay_updates(
        frames, WEEKLY_CUTOFFS, folder, new_scratch_path(spark, "service")
    )


def message_fate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message with the update that stored it and the rebuild that made it live, if any."""
    queued = (
        messages(spark, folder)
        .filter(F.col("queue").isin(*QUEUES))
        .select("seq", "queue", "received_at")
    )
    return message_fates(queued, read_table(spark, folder, "service_calls")).drop(
        "received_at"
    )


def _build_received_log(spark: SparkSession, folder: str) -> str:
    log_folder = new_scratch_path(spark, "log")
    run_available_now(
        ingest.receive_messages(
            stream_table(spark, folder, "broker_frames"), log_folder
        )
    )
    return log_folder


def _build_consumed_log(spark: SparkSession, folder: str) -> str:
    log_folder = _build_received_log(spark, folder)
    queues.consume(
        queues.Backlog.open(spark, log_folder),
        read_table(spark, folder, "service_calls"),
    )
    return log_folder
