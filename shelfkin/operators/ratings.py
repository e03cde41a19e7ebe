"""Transformations on rating rows `(seq, book_id, user_id, rating, status)`. A rating of 0 is an unrated bookmark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import finite_or_null, nan_to_null
from shelfkin.plans.ordering import with_global_row_number
from shelfkin.plans.skew import top_k_per_key

CELL_KEY_COLUMNS = ["book_id", "user_id"]


def drop_zero_ratings(ratings: DataFrame) -> DataFrame:
    """Drop unrated bookmarks. Null and negative ratings are kept."""
    return ratings.filter(~F.col("rating").eqNullSafe(0.0))


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("book_id").isNotNull() & F.col("user_id").isNotNull())


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows that populate a rating matrix cell, replacing null, NaN and infinite ratings with 0."""
    finite_rating = F.coalesce(finite_or_null(F.col("rating")), F.lit(0.0))
    return drop_zero_ratings(drop_null_ids(ratings)).withColumn("rating", finite_rating)


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Return the book-by-user matrix in long format, with `rating` and `seq` from each cell's latest usable row."""
    latest_aggs = [F.max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")]
    return filter_usable_ratings(ratings).groupBy(*CELL_KEY_COLUMNS).agg(*latest_aggs)


def aggregate_interactions(ratings: DataFrame) -> DataFrame:
    """Return `n_rows`, `has_cell` and the cell's `rating` (null if 0) per book and user, including bookmarks."""
    rating_seq = F.when(~F.col("rating").eqNullSafe(0.0), F.col("seq"))
    return ratings.groupBy(*CELL_KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        (F.count(rating_seq) > 0).alias("has_cell"),
        finite_or_null(F.max_by("rating", rating_seq)).alias("rating"),
    )


def get_latest_positive_ratings(cells: DataFrame, n: int) -> DataFrame:
    """Return each user's `n` latest positive ratings, with `rank` 1 for the latest."""
    return top_k_per_key(
        cells.filter(F.col("rating") > 0), "user_id", [F.desc("seq")], n
    )


def get_rated_book_ids(ratings: DataFrame) -> DataFrame:
    """Return the `id` of every book in the rating matrix."""
    return (
        filter_usable_ratings(ratings).select(F.col("book_id").alias("id")).distinct()
    )


def compute_book_norms(cells: DataFrame) -> DataFrame:
    """Return each book's number of non-zero cells and the L2 norm of its rating vector."""
    rating = F.col("rating")
    return cells.groupBy("book_id").agg(
        F.count_if(rating != 0).alias("n_raters"),
        F.sqrt(F.sum(rating * rating)).alias("norm"),
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-zero `(user_id, book_id, rating)` rows, ignoring status."""
    nonzero_ratings = drop_zero_ratings(drop_null_ids(ratings))
    return nonzero_ratings.select(
        "user_id", "book_id", nan_to_null(F.col("rating")).alias("rating")
    ).distinct()


def sort_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Assign each distinct rating a global row number, ordered by user, book and rating (nulls last)."""
    numbered = with_global_row_number(
        deduplicate_ratings(ratings), ["user_id", "book_id", F.asc_nulls_last("rating")]
    )
    return numbered.select("position", "user_id", "book_id", "rating")


def build_sparse_rating_matrix(
    cells: DataFrame, users_per_block: int = 65_536
) -> DataFrame:
    """Return the matrix as compressed sparse rows, for export to numerical tools.

    Each book's row is split into blocks of consecutive user ids, which bounds row size even for the most rated book.
    """
    cell = F.struct("user_id", "rating")
    block_start = F.col("user_id") - F.pmod("user_id", F.lit(users_per_block))
    return (
        cells.groupBy("book_id", block_start.alias("first_user_id"))
        .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
        .selectExpr(
            "book_id",
            "first_user_id",
            "cells.user_id as user_ids",
            "cells.rating as ratings",
        )
    )


def pivot_ratings_by_user(cells: DataFrame, user_ids: list[int]) -> DataFrame:
    """Pivot the matrix to one row per book and one column per user in `user_ids`, filling missing cells with 0."""
    return cells.groupBy("book_id").pivot("user_id", user_ids).max("rating").fillna(0.0)


def get_most_rated_books(cells: DataFrame, n: int) -> list[int]:
    """Return the ids of the `n` books with the most positive ratings, ordered by descending count, then by id."""
    counts = cells.filter(F.col("rating") > 0).groupBy("book_id").count()
    return [row.book_id for row in counts.orderBy(F.desc("count"), "book_id").take(n)]
