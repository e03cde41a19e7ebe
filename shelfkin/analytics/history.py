"""Reports on how update messages change the stored catalog and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import finite_or_null
from shelfkin.operators.catalog import clean_catalog
from shelfkin.operators.merge import history, is_message
from shelfkin.operators.ratings import (
    CELL_KEY_COLUMNS,
    drop_zero_ratings,
    drop_null_ids,
)
from shelfkin.operators.tfidf import count_terms, smoothed_idf
from shelfkin.plans.ordering import running_max, running_sum, with_running_aggregates
from shelfkin.plans.workspace import materialize, materialize_with_metrics


class RatingConflictError(ValueError):
    """Raised when a user has conflicting ratings for the same book."""


def build_catalog_versions(books: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each book's version history (SCD Type 2) on title and tags. Reverting to earlier values adds a version."""
    rows = (
        history(books, updates)
        .filter(F.col("id").isNotNull())
        .withColumn("is_message", is_message())
    )
    order_cols = ["is_message", "seq"]
    tracked_fields = F.struct("title", "tags").alias("text")
    rows = with_running_aggregates(
        rows,
        order_cols,
        {"before": running_max(F.struct(*order_cols, tracked_fields))},
        ["id"],
        include_current=False,
    )
    rows = rows.withColumn(
        "starts", ~F.col("before.text").eqNullSafe(tracked_fields)
    ).drop("before")
    rows = with_running_aggregates(
        rows, order_cols, {"version": running_sum(F.col("starts").cast("int"))}, ["id"]
    )
    first_row = F.min(F.struct(*order_cols, "origin", "title", "tags")).alias("first")
    versions = materialize(
        rows.groupBy("id", "version").agg(first_row, F.count("*").alias("n_rows"))
    )
    superseded = versions.select(
        "id", (F.col("version") - 1).alias("version"), F.lit(False).alias("is_current")
    )
    return versions.join(superseded, ["id", "version"], "left").select(
        "id",
        F.col("version").cast("int"),
        "first.title",
        "first.tags",
        "first.origin",
        F.col("first.seq").alias("first_seq"),
        "n_rows",
        F.col("is_current").isNull().alias("is_current"),
    )


def find_rating_conflicts(
    ratings: DataFrame, updates: DataFrame, strict: bool = False
) -> DataFrame:
    """Find (book, user) pairs with multiple distinct ratings, counting null as a value. If `strict`, raise on any."""
    rows = drop_zero_ratings(drop_null_ids(history(ratings, updates)))
    distinct_ratings = rows.groupBy(
        *CELL_KEY_COLUMNS, finite_or_null(F.col("rating")).alias("value")
    ).agg(
        F.max(F.when(is_message(), F.col("seq"))).alias("last_message"),
        F.max(F.when(~is_message(), F.col("seq"))).alias("last_stored"),
    )
    latest_rating = F.when(
        F.count("last_message") > 0, F.max_by("value", "last_message")
    ).otherwise(F.max_by("value", "last_stored"))
    conflicts = (
        distinct_ratings.groupBy(*CELL_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            latest_rating.alias("latest"),
            (F.count("last_stored") < 2).alias("from_messages"),
        )
        .filter(F.col("n_values") > 1)
    )
    if strict and (example := conflicts.first()):
        raise RatingConflictError(
            f"User {example.user_id} rated book {example.book_id} in {example.n_values} ways."
        )
    return conflicts


def compute_vocabulary_drift(books: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the terms whose document frequency is changed by the updates. Only updated books are tokenized twice."""
    old_tags = clean_catalog(books).select("id", F.col("tags").alias("old"))
    new_tags = clean_catalog(updates).select("id", F.col("tags").alias("new"))
    joined, n_books = materialize_with_metrics(
        old_tags.join(new_tags, "id", "full"), old=F.count("old"), new=F.count("*")
    )

    def get_term_occurrences(
        condition: str, tags_col: str, old_freq: int, new_freq: int
    ) -> DataFrame:
        terms = count_terms(
            joined.filter(condition).select("id", F.col(tags_col).alias("tags"))
        )
        return terms.select(
            "term", F.lit(old_freq).alias("old_freq"), F.lit(new_freq).alias("new_freq")
        )

    idf_cols = {
        f"{side}_idf": F.when(
            F.col(f"{side}_freq") > 0,
            smoothed_idf(F.col(f"{side}_freq"), n_books[side]),
        )
        for side in ("old", "new")
    }
    return (
        get_term_occurrences("new is null", "old", 1, 1)
        .union(get_term_occurrences("new is not null", "old", 1, 0))
        .union(get_term_occurrences("new is not null", "new", 0, 1))
        .groupBy("term")
        .agg(F.sum("old_freq").alias("old_freq"), F.sum("new_freq").alias("new_freq"))
        .filter("old_freq != new_freq")
        .withColumns(idf_cols)
    )
