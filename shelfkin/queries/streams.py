"""Queries that run a streaming job over an entire input table and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfkin.jobs import models
from shelfkin.operators.messages import (
    to_catalog_rows,
    get_valid_messages,
    to_rating_rows,
)
from shelfkin.operators.rating_model import to_distance_entries
from shelfkin.plans.workspace import new_scratch_path
from shelfkin.queries.inputs import build_content_model
from shelfkin.sources.store import Snapshot
from shelfkin.sources.tables import read_table, stream_table
from shelfkin.streaming import ingest, monitors, recommend, upserts
from shelfkin.streaming.sinks import run_available_now, write_backlog_to_table


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log of broker errors and messages that failed to decode."""
    return write_backlog_to_table(
        ingest.failed_frames(_read_frame_stream(spark, folder)),
        new_scratch_path(spark, "errors"),
    )


def stream_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the stream of catalog messages to typed catalog rows."""
    return write_backlog_to_table(
        to_catalog_rows(get_valid_messages(_read_frame_stream(spark, folder))),
        new_scratch_path(spark, "elements"),
    )


def stream_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the stream of activity messages to typed rating rows."""
    return write_backlog_to_table(
        to_rating_rows(get_valid_messages(_read_frame_stream(spark, folder))),
        new_scratch_path(spark, "activities"),
    )


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each message."""
    return _run_to_snapshot(
        ingest.drop_redeliveries, _read_frame_stream(spark, folder)
    ).read(ingest.FIRST_DELIVERIES)


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert catalog messages and return each book's current title and tags."""
    books = read_table(spark, folder, "books")
    current_books = upserts.BOOKS_TABLE.read(
        _run_to_snapshot(
            upserts.upsert_catalog, _read_frame_stream(spark, folder), books
        )
    )
    return current_books.select("id", "title", "tags", "origin", "seq")


def stream_rating_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert activity messages and return the current rating matrix."""
    ratings = read_table(spark, folder, "ratings")
    current_ratings = upserts.CELLS_TABLE.read(
        _run_to_snapshot(
            upserts.upsert_ratings, _read_frame_stream(spark, folder), ratings
        )
    )
    return current_ratings.select("book_id", "user_id", "rating", "origin", "seq")


def stream_rating_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's current nine rating neighbors."""
    ratings = read_table(spark, folder, "ratings")
    snapshot = _run_to_snapshot(
        upserts.maintain_rating_neighbors, _read_frame_stream(spark, folder), ratings
    )
    return to_distance_entries(upserts.read_current_neighbors(snapshot))


def stream_new_book_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content neighbors assigned to each newly announced book before any model rebuild."""
    snapshot = _run_to_snapshot(
        recommend.new_book_neighbors,
        _read_frame_stream(spark, folder),
        build_content_model(spark, folder),
    )
    return snapshot.read(recommend.NEW_BOOK_NEIGHBORS_TABLE)


def stream_serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Serve requests as they arrive and return one response per request."""
    books, ratings = (read_table(spark, folder, name) for name in ("books", "ratings"))
    rating_settings = models.RatingSettings(save_lists=True)
    model_snapshot = models.build_missing_models(
        spark, new_scratch_path(spark, "models"), books, ratings, rating=rating_settings
    )
    content_model = models.load_content_model(model_snapshot)
    rating_model = models.load_rating_model(model_snapshot)
    output_snapshot = _run_to_snapshot(
        recommend.serve_requests,
        stream_table(spark, folder, "rec_requests"),
        content_model,
        rating_model,
    )
    return output_snapshot.read(recommend.RESPONSES_TABLE).drop("scores")


def stream_queue_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly volume, failure, redelivery and latency metrics for each queue."""
    return monitors.QUEUE_HEALTH_TABLE.read(
        _run_to_snapshot(monitors.queue_health, _read_frame_stream(spark, folder))
    )


def stream_trending_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten books by number of raters in each one-day sliding window."""
    return _run_to_snapshot(
        monitors.trending_books, _read_frame_stream(spark, folder)
    ).read(monitors.TRENDING_TABLE)


def stream_early_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how soon each new book was rated after its announcement."""
    snapshot = _run_to_snapshot(
        monitors.early_ratings,
        _read_frame_stream(spark, folder),
        read_table(spark, folder, "books"),
    )
    return monitors.EARLY_RATINGS_TABLE.read(snapshot).drop("version")


def _read_frame_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "broker_frames")


def _run_to_snapshot(
    job: Callable[..., DataStreamWriter], stream: DataFrame, *inputs: object
) -> Snapshot:
    output_folder = new_scratch_path(stream.sparkSession, job.__name__)
    run_available_now(job(stream, *inputs, output_folder))
    return Snapshot.open(stream.sparkSession, output_folder)
