"""Streaming metrics on queue health and reader activity, computed from broker frames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfkin.operators.messages import (
    to_catalog_rows,
    decode_frames,
    get_valid_messages,
    to_rating_rows,
)
from shelfkin.operators.ratings import drop_null_ids
from shelfkin.plans.skew import lookup, top_k_per_key
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.sources.incremental import KeyedTable, append_batch, filter_by_values
from shelfkin.sources.store import PendingSnapshot
from shelfkin.streaming.sinks import publish_batches

MICROSECOND = timedelta(microseconds=1)
LATE_AFTER_MICROS = 10 * 60 * 1_000_000
DAY_MICROS = 24 * 60 * 60 * 1_000_000

# The hourly frame count increases monotonically, so the row with the highest count is the latest.
QUEUE_HEALTH_TABLE = KeyedTable(
    "queue_health", ("queue", "hour_start"), lambda: F.col("n_frames")
)
TRENDING_TABLE = "trending_books"
RATERS_TABLE = "raters_by_slide"
EARLY_RATINGS_TABLE = KeyedTable(
    "early_ratings", ("book_id",), lambda: F.col("version")
)
UNCATALOGUED_RATINGS_TABLE = "uncatalogued_ratings"


def queue_health(frames: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain volume, failure, redelivery and delay metrics per queue and UTC hour of arrival.

    There is no watermark because late frames must always be counted. The state is one small row per queue and hour.
    """
    outcome = F.col("outcome")
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")

    def is_redelivery_header(header: Column) -> Column:
        return (header.getField("name") == "redelivered") & (
            header.getField("value") == "true"
        )

    hourly_metrics = (
        decode_frames(frames)
        .groupBy(
            "queue",
            F.window("received_at", "1 hour").getField("start").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("n_frames"),
            F.count_if(outcome == "ok").alias("n_ok"),
            F.count_if(outcome == "broker_error").alias("n_errors"),
            F.count_if(~outcome.isin("ok", "broker_error")).alias("n_rejected"),
            F.count_if(F.exists("headers", is_redelivery_header)).alias(
                "n_redelivered"
            ),
            F.count_if(delay > LATE_AFTER_MICROS).alias("n_late"),
            F.max(delay).alias("max_delay_us"),
        )
    )
    return publish_batches(
        hourly_metrics,
        folder,
        lambda batch, pending: QUEUE_HEALTH_TABLE.upsert(pending, batch),
    ).outputMode("update")


def trending_books(
    frames: DataFrame,
    folder: str,
    k: int = 10,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
    max_lateness: timedelta | None = None,
) -> DataStreamWriter:
    """Maintain the top `k` books by distinct users with a positive rating, per sliding window of send time.

    By default, late ratings can update a window indefinitely, so no watermark could bound the streaming state.
    The query is stateless instead: user-book pairs are stored in a table by slide interval, and each batch reads only
    the slides of the windows it affects. Ratings more than `max_lateness` behind the latest event time of earlier
    batches are dropped.
    """
    if length % slide:
        raise ValueError("A window must be a whole number of slides.")
    n_slides = length // slide
    slide_micros = slide // MICROSECOND
    positive_ratings = (
        drop_null_ids(
            to_rating_rows(get_valid_messages(frames), "sent_at", "received_at")
        )
        .filter(F.col("rating") > 0)
        .select(
            "book_id",
            "user_id",
            F.unix_micros(F.coalesce("sent_at", "received_at")).alias("micros"),
        )
    )
    slide_no = F.expr(
        f"(micros - pmod(micros, {slide_micros})) div {slide_micros}"
    ).alias("slide_no")
    windows = F.explode(F.sequence(F.col("slide_no") - n_slides + 1, "slide_no")).alias(
        "window_no"
    )

    def update_rankings(batch: DataFrame, pending: PendingSnapshot) -> None:
        latest_micros = pending.notes.get("latest_micros")
        if max_lateness is not None and latest_micros is not None:
            batch = batch.filter(
                F.col("micros") >= latest_micros - max_lateness // MICROSECOND
            )
        batch, metrics = materialize_with_metrics(
            batch, latest=F.greatest(F.max("micros"), F.lit(latest_micros).cast("long"))
        )
        pending.notes["latest_micros"] = metrics["latest"]
        raters = (
            batch.select(slide_no, "book_id", "user_id")
            .distinct()
            .sortWithinPartitions("slide_no")
        )
        affected_keys = materialize(
            append_batch(pending, RATERS_TABLE, raters)
            .select(windows, "book_id")
            .distinct()
        )

        slides = F.explode(
            F.sequence("window_no", F.col("window_no") + n_slides - 1)
        ).alias("slide_no")
        window_raters = filter_by_values(
            pending.read(RATERS_TABLE), affected_keys.select(slides).distinct()
        )
        window_start = F.timestamp_micros(F.col("window_no") * slide_micros).alias(
            "window_start"
        )
        counts = (
            lookup(
                window_raters.select(windows, "book_id", "user_id"),
                affected_keys,
                ["window_no", "book_id"],
                "semi",
            )
            .groupBy(window_start, "book_id")
            .agg(F.count_distinct("user_id").alias("n_users"))
        )
        # Counts never decrease, so the new top k can only come from the previous top k and the recounted books.
        if TRENDING_TABLE in pending:
            counts = counts.unionByName(pending.read(TRENDING_TABLE).drop("rank"))
        counts = counts.groupBy("window_start", "book_id").agg(
            F.max("n_users").alias("n_users")
        )
        top_books = top_k_per_key(
            counts, "window_start", [F.desc("n_users"), "book_id"], k
        )
        pending.write(
            TRENDING_TABLE,
            top_books.select("window_start", "rank", "book_id", "n_users"),
        )

    return publish_batches(positive_ratings, folder, update_rankings)


def early_ratings(frames: DataFrame, books: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain each new book's first rating time and rater counts before and within a day after its announcement.

    A rating can arrive arbitrarily long before its book's announcement, so a stream-stream join would need unbounded
    state. Instead, ratings of books not in `books` are stored in a table, and each batch recomputes the affected books.
    """
    catalog_ids = materialize(
        books.select(F.col("id").alias("book_id")).dropna().distinct()
    )

    def create_table(pending: PendingSnapshot) -> None:
        stats_schema = "announced_at timestamp, first_rated_at timestamp, n_before long, n_first_day long"
        pending.create(
            EARLY_RATINGS_TABLE.name, f"book_id long, {stats_schema}, version int"
        )

    def update_stats(batch: DataFrame, pending: PendingSnapshot) -> None:
        messages = materialize(batch)
        ratings = drop_null_ids(to_rating_rows(messages, "received_at")).filter(
            F.col("rating") != 0
        )
        ratings = lookup(
            ratings.select("book_id", "user_id", "received_at"),
            catalog_ids,
            "book_id",
            "anti",
        )
        ratings = append_batch(pending, UNCATALOGUED_RATINGS_TABLE, ratings)
        announcements = (
            to_catalog_rows(messages, "received_at")
            .select("id", "received_at")
            .toDF("book_id", "announced_at")
        )
        announcements = lookup(announcements.dropna(), catalog_ids, "book_id", "anti")
        updates = announcements.unionByName(
            ratings.select("book_id"), allowMissingColumns=True
        )
        affected_books = (
            updates.withColumn("touched", F.lit(True))
            .unionByName(
                EARLY_RATINGS_TABLE.read(pending).select(*updates.columns),
                allowMissingColumns=True,
            )
            .groupBy("book_id")
            .agg(
                F.min("announced_at").alias("announced_at"),
                F.max("touched").alias("touched"),
            )
            .dropna()
        )
        stats = _compute_early_rating_stats(
            materialize(affected_books.drop("touched")),
            pending.read(UNCATALOGUED_RATINGS_TABLE),
        )
        EARLY_RATINGS_TABLE.upsert(
            pending, stats.withColumn("version", F.lit(pending.version))
        )

    decoded = get_valid_messages(frames).select("seq", "queue", "fields", "received_at")
    return publish_batches(decoded, folder, update_stats, create_table)


def _compute_early_rating_stats(
    announcements: DataFrame, ratings: DataFrame
) -> DataFrame:
    elapsed_micros = F.unix_micros("received_at") - F.unix_micros("announced_at")
    stats = (
        lookup(ratings, announcements, "book_id")
        .groupBy("book_id", "user_id")
        .agg(
            F.min("received_at").alias("rated_at"),
            F.max(elapsed_micros < 0).alias("before"),
            F.max((elapsed_micros >= 0) & (elapsed_micros < DAY_MICROS)).alias(
                "first_day"
            ),
        )
        .groupBy("book_id")
        .agg(
            F.min("rated_at").alias("first_rated_at"),
            F.count_if("before").alias("n_before"),
            F.count_if("first_day").alias("n_first_day"),
        )
    )
    return announcements.join(stats, "book_id", "left").fillna(
        0, ["n_before", "n_first_day"]
    )
