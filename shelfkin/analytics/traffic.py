"""Reports on the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.operators import requests as rq
from shelfkin.operators.calls import message_fates
from shelfkin.operators.catalog import drop_incomplete
from shelfkin.operators.content_model import N_CONTENT_NEIGHBORS
from shelfkin.operators.messages import to_catalog_rows, to_rating_rows
from shelfkin.operators.rating_model import N_RATING_NEIGHBORS
from shelfkin.operators.ratings import filter_usable_ratings
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize
from shelfkin.similarity.lists import explode_lists

DAY_SECONDS = 24 * 60 * 60


def build_daily_report(requests: DataFrame, known_books: DataFrame) -> DataFrame:
    """Count successful, rejected and capped requests per UTC day and route.

    All neighbor lists of a model have the same length, so this needs only each model's size, not the lists.
    """
    k = F.when(F.col("route") == rq.CONTENT_ROUTE, N_CONTENT_NEIGHBORS).otherwise(
        N_RATING_NEIGHBORS
    )
    # One row per route, so this is safe to broadcast below.
    list_lengths = known_books.groupBy("route").agg(
        F.least(k, F.count("*") - 1).alias("list_length")
    )
    request_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("requested_at") / DAY_SECONDS).cast("int")
    )
    status = F.col("verdict")
    n_recs = F.when(status == "ok", rq.answer_length(F.col("list_length")))
    return (
        rq.validate(rq.parse_requests(requests), known_books)
        .join(F.broadcast(list_lengths), "route", "left")
        .groupBy(request_date.alias("request_date"), "route")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(status == "ok").alias("n_ok"),
            F.count_if(status == "unknown_book").alias("n_unknown"),
            F.count_if(~status.isin("ok", "unknown_book")).alias("n_invalid"),
            F.count_distinct(F.when(status == "ok", F.col("book_id"))).alias("n_books"),
            F.coalesce(F.sum(n_recs), F.lit(0)).alias("n_recs"),
            F.count_if(n_recs < F.col("num_recs")).alias("n_capped"),
        )
    )


def compute_exposure(
    neighbor_lists: DataFrame, requests: DataFrame, route: str
) -> DataFrame:
    """For each book in a model, count the neighbor lists and the responses on `route` that include it."""
    parsed = rq.parse_requests(requests.filter(F.col("route") == route))
    request_counts = parsed.groupBy(*rq.TARGET, "num_recs").agg(
        F.count("*").alias("n_served")
    )
    neighbor_lists = materialize(
        neighbor_lists.select(
            "id",
            "rec_ids",
            F.size(F.filter("scores", lambda s: s > 0)).alias("last_rank"),
        )
    )
    responses = rq.answer(
        request_counts, rq.by_route({route: neighbor_lists.drop("last_rank")})
    )
    list_counts = (
        explode_lists(neighbor_lists)
        .groupBy(F.col("rec_id").alias("book_id"))
        .agg(
            F.count_if(F.col("rank") <= F.col("last_rank")).alias("n_related"),
            F.count_if(F.col("rank") > F.col("last_rank")).alias("n_filler"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
        )
    )
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*list_counts.columns[1:], "n_served")
    ]
    return (
        list_counts.unionByName(
            responses.select(F.explode("rec_ids").alias("book_id"), "n_served"),
            allowMissingColumns=True,
        )
        .unionByName(
            neighbor_lists.select(F.col("id").alias("book_id")),
            allowMissingColumns=True,
        )
        .groupBy("book_id")
        .agg(*agg_exprs)
    )


def find_stale_model_requests(
    requests: DataFrame, known_books: DataFrame, messages: DataFrame, calls: DataFrame
) -> DataFrame:
    """Find requests for unknown books made after the book's message arrived but before a model rebuild included it."""
    book_messages = rq.by_route(
        {
            rq.CONTENT_ROUTE: drop_incomplete(to_catalog_rows(messages, "received_at")),
            rq.RATING_ROUTE: filter_usable_ratings(
                to_rating_rows(messages, "received_at")
            ),
        }
    ).select("seq", "received_at", *rq.TARGET)
    new_book_timestamps = materialize(
        message_fates(lookup(book_messages, known_books, rq.TARGET, "anti"), calls)
        .groupBy(*rq.TARGET)
        .agg(F.min("received_at").alias("known_at"), F.min("live_at").alias("live_at"))
    )
    return (
        lookup(
            rq.parse_requests(requests).filter(F.col("num_recs").isNotNull()),
            new_book_timestamps,
            rq.TARGET,
        )
        .filter(
            "known_at <= requested_at and (live_at is null or live_at > requested_at)"
        )
        .select("request_id", *rq.TARGET, "requested_at", "known_at", "live_at")
    )
