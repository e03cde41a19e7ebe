"""Streaming recommendations from models that stay fixed for the lifetime of the query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfkin.operators import requests as rq
from shelfkin.operators.catalog import drop_incomplete, normalize_tags
from shelfkin.operators.content_model import N_CONTENT_NEIGHBORS, ContentModel
from shelfkin.operators.messages import to_catalog_rows, get_valid_messages
from shelfkin.operators.rating_model import RatingModel
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize
from shelfkin.similarity.lists import explode_lists
from shelfkin.similarity.search import FrozenIndex
from shelfkin.similarity.vectors import TileConfig, Vectors
from shelfkin.sources.incremental import append_batch
from shelfkin.sources.store import PendingSnapshot
from shelfkin.streaming.ingest import not_yet_in
from shelfkin.streaming.sinks import publish_batches

NEW_BOOK_NEIGHBORS_TABLE = "new_book_neighbors"
RESPONSES_TABLE = "responses"
RESPONSE_SCHEMA = "request_id long, route string, rec_ids array<long>, scores array<double>, error string"


def new_book_neighbors(
    frames: DataFrame,
    model: ContentModel,
    folder: str,
    k: int = N_CONTENT_NEIGHBORS,
    sizes: TileConfig = TileConfig(),
) -> DataStreamWriter:
    """For each message announcing a book that is not in the model, append the `k` most similar catalog books."""
    index = FrozenIndex.build(Vectors.gather(model.weights, sizes), k)

    def create_table(pending: PendingSnapshot) -> None:
        pending.create(
            NEW_BOOK_NEIGHBORS_TABLE,
            "seq long, id long, rank int, rec_id long, score double",
        )

    def append_neighbors(batch: DataFrame, pending: PendingSnapshot) -> None:
        new_books = materialize(
            lookup(materialize(batch), model.catalog.select("id"), "id", "anti")
        )
        # The same book may be announced many times, so key the vectors by message `seq` instead of book id.
        texts = normalize_tags(new_books).select(F.col("seq").alias("id"), "tags")
        neighbors = index.nearest(model.vocabulary.weigh(texts)).withColumnRenamed(
            "id", "seq"
        )
        append_batch(
            pending,
            NEW_BOOK_NEIGHBORS_TABLE,
            explode_lists(new_books.select("seq", "id").join(neighbors, "seq")),
        )

    return publish_batches(
        drop_incomplete(to_catalog_rows(get_valid_messages(frames))),
        folder,
        append_neighbors,
        create_table,
    )


def serve_requests(
    requests: DataFrame, content: ContentModel, rating: RatingModel, folder: str
) -> DataStreamWriter:
    """Append exactly one response per request id, even for duplicate or late requests."""
    content_lists, rating_lists = (
        model.saved_lists or materialize(model.served_lists())
        for model in (content, rating)
    )

    def create_table(pending: PendingSnapshot) -> None:
        pending.create(RESPONSES_TABLE, RESPONSE_SCHEMA)

    def append_responses(batch: DataFrame, pending: PendingSnapshot) -> None:
        parsed = materialize(rq.parse_requests(batch))
        new_requests = not_yet_in(parsed, pending, RESPONSES_TABLE, ["request_id"])
        lists_by_route = {
            rq.CONTENT_ROUTE: rq.needed_content_lists(parsed, content_lists),
            rq.RATING_ROUTE: rating_lists,
        }
        responses = rq.answer(new_requests, rq.by_route(lists_by_route)).withColumn(
            "error", rq.error()
        )
        append_batch(
            pending,
            RESPONSES_TABLE,
            responses.select("request_id", "route", "rec_ids", "scores", "error"),
        )

    return publish_batches(
        requests.drop("requested_at"), folder, append_responses, create_table
    )
