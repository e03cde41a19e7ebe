"""Queries on the ratings and the rating model."""

from pyspark.sql import DataFrame, SparkSession

from shelfkin.operators import graph, ratings
from shelfkin.operators.catalog import clean_catalog
from shelfkin.operators.rating_model import to_distance_entries
from shelfkin.operators.requests import RATING_ROUTE, parse_requests, requested_books
from shelfkin.queries.inputs import build_rating_model
from shelfkin.similarity.lists import explode_lists
from shelfkin.sources.tables import read_table


def drop_zero_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop zero ratings, which only represent bookmarks."""
    return ratings.drop_zero_ratings(read_table(spark, folder, "ratings"))


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero ratings deduplicated by book, user and rating, ignoring status."""
    return ratings.deduplicate_ratings(read_table(spark, folder, "ratings"))


def rating_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the book-by-user rating matrix in long format."""
    return ratings.rating_cells(read_table(spark, folder, "ratings"))


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the book-by-user rating matrix in compressed sparse row (CSR) format, in blocks of user ids."""
    return ratings.build_sparse_rating_matrix(rating_cells(spark, folder))


def fit_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rated book's rater count and the L2 norm of its rating vector."""
    return ratings.compute_book_norms(rating_cells(spark, folder))


def rating_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cosine distance from each requested book to every book that shares a rater with it."""
    requested = requested_books(
        parse_requests(read_table(spark, folder, "rec_requests")), RATING_ROUTE
    )
    return build_rating_model(spark, folder).distances(requested)


def rating_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rated book's nine nearest neighbors by rating similarity."""
    return to_distance_entries(build_rating_model(spark, folder).neighbors())


def rating_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return most rating neighbors within distance 0.95, using an approximate search that limits work on heavy users."""
    return to_distance_entries(build_rating_model(spark, folder).strong_neighbors())


def rating_neighbors_centered(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating neighbors after mean-centering each user's ratings, for pairs with at least three common raters."""
    column_mapping = {
        "id": "book_id",
        "score": "similarity",
        "n_votes": "common_raters",
    }
    return explode_lists(
        build_rating_model(spark, folder).centered_neighbors()
    ).withColumnsRenamed(column_mapping)


def neighbor_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's PageRank in the rating neighbor graph."""
    return graph.compute_pagerank(build_rating_model(spark, folder).neighbors())


def multi_hop_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return twenty neighbors per book, reachable within three hops in the rating neighbor graph."""
    return graph.find_shortest_paths(
        build_rating_model(spark, folder).neighbors(pad=False)
    )


def propagate_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Impute tags for rated books that have none, using the tags of similarly rated books."""
    return graph.impute_tags(
        build_rating_model(spark, folder),
        clean_catalog(read_table(spark, folder, "books")),
    )
