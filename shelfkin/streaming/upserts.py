"""Streaming upserts for the catalog, the rating matrix and the rating neighbor lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfkin.operators.catalog import drop_incomplete
from shelfkin.operators.list_repair import N_PADDING_ENTRIES, repair_neighbor_lists
from shelfkin.operators.merge import arrival, with_origin
from shelfkin.operators.messages import (
    to_catalog_rows,
    get_valid_messages,
    to_rating_rows,
)
from shelfkin.operators.rating_model import N_RATING_NEIGHBORS, RatingModel
from shelfkin.operators.ratings import compute_book_norms, rating_cells
from shelfkin.plans.workspace import materialize
from shelfkin.sources.incremental import KeyedTable
from shelfkin.sources.store import PendingSnapshot, Snapshot
from shelfkin.streaming.sinks import publish_batches

BOOKS_TABLE = KeyedTable("books", ("id",), arrival)
CELLS_TABLE = KeyedTable("cells", ("book_id", "user_id"), arrival, compact=True)
NORMS_TABLE = KeyedTable("norms", ("book_id",), lambda: F.col("version"))
RATING_LISTS_TABLE = KeyedTable("rating_lists", ("id",), lambda: F.col("version"))
# Above this fraction of changed books, a full refresh is cheaper than repairing the lists incrementally.
FULL_REFRESH_FRACTION = 0.1


def upsert_catalog(
    frames: DataFrame, books: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain `BOOKS_TABLE`: the raw title and tags of each book's latest complete row. `books` is loaded once."""
    updates = with_origin(
        drop_incomplete(to_catalog_rows(get_valid_messages(frames))), "message"
    )

    def initialize(pending: PendingSnapshot) -> None:
        BOOKS_TABLE.upsert(
            pending,
            BOOKS_TABLE.latest(
                with_origin(drop_incomplete(books), "stored").select(*updates.columns)
            ),
        )

    def upsert_batch(batch: DataFrame, pending: PendingSnapshot) -> None:
        BOOKS_TABLE.upsert(pending, BOOKS_TABLE.latest(batch))

    return publish_batches(updates, folder, upsert_batch, initialize)


def upsert_ratings(
    frames: DataFrame, ratings: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain the rating matrix (`CELLS_TABLE`) and book norms (`NORMS_TABLE`) atomically. `ratings` is loaded once."""

    def upsert_batch(batch: DataFrame, pending: PendingSnapshot) -> None:
        _refresh_norms(_upsert_cells(batch, pending), pending)

    return publish_batches(
        _parse_rating_updates(frames),
        folder,
        upsert_batch,
        lambda pending: _load_ratings(ratings, pending),
    )


def maintain_rating_neighbors(
    frames: DataFrame, ratings: DataFrame, folder: str, k: int = N_RATING_NEIGHBORS
) -> DataStreamWriter:
    """Like `upsert_ratings`, but also maintain each book's exact neighbors, which `read_current_neighbors` reads.

    Each batch appends only the lists that changed. Lists store more than `k` entries, so a list can lose a few
    before it has to be recomputed.
    """
    depth = k + N_PADDING_ENTRIES

    def upsert_neighbors(neighbors: DataFrame, pending: PendingSnapshot) -> None:
        RATING_LISTS_TABLE.upsert(
            pending, neighbors.withColumn("version", F.lit(pending.version))
        )
        pending.notes["list_length"] = k

    def initialize(pending: PendingSnapshot) -> None:
        upsert_neighbors(_load_ratings(ratings, pending).neighbors(depth), pending)

    def upsert_batch(batch: DataFrame, pending: PendingSnapshot) -> None:
        changed_books = _upsert_cells(batch, pending)
        n_changed = changed_books.count()
        if (
            n_changed
            > FULL_REFRESH_FRACTION * pending.read(NORMS_TABLE.name, slice(1)).count()
        ):
            pending.drop(RATING_LISTS_TABLE.name)
            pending.drop(NORMS_TABLE.name)
            cells = materialize(
                CELLS_TABLE.read_whole(pending).select(*CELLS_TABLE.keys, "rating"),
                compact=True,
            )
            upsert_neighbors(
                RatingModel(cells, _upsert_norms(cells, pending)).neighbors(depth),
                pending,
            )
        elif n_changed:
            changed_model = _refresh_norms(changed_books, pending)
            full_model = RatingModel(
                CELLS_TABLE.read(pending), NORMS_TABLE.read(pending)
            )
            raters = materialize(changed_model.cells.select("user_id").distinct())
            rater_cells = materialize(CELLS_TABLE.matching(pending, raters))
            co_rated_model = RatingModel(
                rater_cells,
                NORMS_TABLE.matching(pending, rater_cells.select("book_id").distinct()),
            )
            upsert_neighbors(
                repair_neighbor_lists(
                    RATING_LISTS_TABLE.read(pending),
                    changed_model.ids,
                    co_rated_model,
                    full_model,
                    k,
                    depth,
                ),
                pending,
            )

    return publish_batches(
        _parse_rating_updates(frames), folder, upsert_batch, initialize
    )


def read_current_neighbors(snapshot: Snapshot) -> DataFrame:
    """Return all neighbor lists published by `maintain_rating_neighbors`, truncated to its `k`."""
    length = snapshot.notes["list_length"]
    return RATING_LISTS_TABLE.read(snapshot).select(
        "id", *[F.slice(name, 1, length).alias(name) for name in ("rec_ids", "scores")]
    )


def _parse_rating_updates(frames: DataFrame) -> DataFrame:
    return to_rating_rows(get_valid_messages(frames))


def _load_ratings(ratings: DataFrame, pending: PendingSnapshot) -> RatingModel:
    cells = CELLS_TABLE.upsert(pending, with_origin(rating_cells(ratings), "stored"))
    return RatingModel(cells, _upsert_norms(cells, pending))


def _upsert_cells(batch: DataFrame, pending: PendingSnapshot) -> DataFrame:
    """Upsert a batch of rating rows and return the distinct ids of the affected books."""
    return (
        CELLS_TABLE.upsert(pending, with_origin(rating_cells(batch), "message"))
        .select("book_id")
        .distinct()
    )


def _refresh_norms(books: DataFrame, pending: PendingSnapshot) -> RatingModel:
    """Recompute and upsert the norms of the given books, and return a model restricted to them."""
    cells = CELLS_TABLE.matching(pending, books)
    # Recompute norms instead of adjusting them incrementally, so rounding errors do not accumulate.
    return RatingModel(cells, _upsert_norms(cells, pending))


def _upsert_norms(cells: DataFrame, pending: PendingSnapshot) -> DataFrame:
    return NORMS_TABLE.upsert(
        pending, compute_book_norms(cells).withColumn("version", F.lit(pending.version))
    )
