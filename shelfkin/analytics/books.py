"""Per-book and per-term statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.operators.catalog import clean_catalog
from shelfkin.operators.ratings import aggregate_interactions, drop_null_ids
from shelfkin.operators.requests import parse_requests
from shelfkin.operators.tfidf import SINGLE_WORDS, count_terms
from shelfkin.plans.ordering import running_sum, with_running_aggregates
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are counted almost exactly.
AUDIENCE_SKETCH_BITS = 14


def compute_book_rating_stats(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Compute row counts, user counts and statistics of the non-zero ratings for each book.

    The median is exact. It is derived from a per-book rating histogram, which avoids collecting a book's ratings.
    """
    histogram = materialize(
        aggregate_interactions(drop_null_ids(ratings))
        .groupBy("book_id", "rating")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_users"))
    )
    rater_count = F.when(F.col("rating").isNotNull(), F.col("n_users")).otherwise(0)
    totals = materialize(
        histogram.groupBy("book_id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_users").alias("n_users"),
            F.sum(rater_count).alias("n_raters"),
            F.try_divide(
                F.sum(F.col("rating") * rater_count), F.sum(rater_count)
            ).alias("mean_rating"),
        )
    )
    bins = histogram.select(
        "book_id", "rating", F.col("n_users").alias("height")
    ).dropna()
    bins = with_running_aggregates(
        bins, ["rating"], {"up_to": running_sum(F.col("height"))}, ["book_id"]
    )
    midpoint = F.col("n_raters") / 2
    medians = (
        lookup(bins, totals.select("book_id", "n_raters"), "book_id")
        .filter(midpoint.between(F.col("up_to") - F.col("height"), F.col("up_to")))
        .groupBy("book_id")
        .agg(F.avg("rating").alias("median_rating"))
    )
    stats = totals.join(medians, "book_id", "left")
    titles = clean_catalog(books).select(F.col("id").alias("book_id"), "title")
    return stats.join(titles, "book_id", "left").select(
        "book_id", "title", *stats.columns[1:]
    )


def compute_model_coverage(
    books: DataFrame, ratings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each known book's request count and, per model, whether it can be served or the reason it cannot."""
    content_states = ("absent", "incomplete", "no_terms", "isolated", "ok")
    rating_states = ("absent", "unrated", "zero_vector", "isolated", "ok")

    # Books that share an n-gram also share its unigrams, so unigrams are enough to detect isolated books.
    catalog = materialize(clean_catalog(books).select("id", "tags"))
    unigrams = count_terms(catalog, SINGLE_WORDS).select(
        "id", F.col("term").alias("feature")
    )
    content_coverage = _compute_coverage_stage(books, catalog, unigrams)

    interactions = materialize(
        aggregate_interactions(ratings).withColumnsRenamed(
            {"book_id": "id", "user_id": "feature"}
        )
    )
    cells = interactions.filter("has_cell and id is not null and feature is not null")
    rating_coverage = _compute_coverage_stage(
        interactions,
        cells,
        cells.filter(F.col("rating").isNotNull()).select("id", "feature"),
    )

    request_counts = (
        parse_requests(requests)
        .groupBy(F.col("book_id").alias("id"))
        .agg(F.count("*").alias("n_requests"))
    )

    def level_to_state(states: tuple[str, ...], level_col: str) -> Column:
        return F.get(F.lit(list(states)), F.coalesce(level_col, F.lit(0))).alias(
            f"{level_col}_state"
        )

    return (
        content_coverage.toDF("id", "content")
        .join(rating_coverage.toDF("id", "rating"), "id", "full")
        .join(request_counts, "id", "left")
        .withColumnRenamed("id", "book_id")
        .select(
            "book_id",
            level_to_state(content_states, "content"),
            level_to_state(rating_states, "rating"),
            "n_requests",
        )
        .fillna(0, "n_requests")
    )


def estimate_users_per_term(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the distinct user count for each tag word by merging per-book HyperLogLog sketches."""
    sketches = (
        drop_null_ids(ratings)
        .groupBy(F.col("book_id").alias("id"))
        .agg(F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    return (
        count_terms(clean_catalog(books), SINGLE_WORDS)
        .join(sketches, "id", "left")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_books"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("n_users"),
        )
    )


def _compute_coverage_stage(
    source_rows: DataFrame, model_rows: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each id's highest coverage level: 1 in the source, 2 in the model, 3 has a feature, 4 shares a feature."""
    feature_levels = features.groupBy("feature").agg(
        F.when(F.count("*") > 1, 4).otherwise(3).alias("level")
    )
    return (
        lookup(features, materialize(feature_levels), "feature")
        .select("id", "level")
        .union(model_rows.select("id", F.lit(2)))
        .union(source_rows.select("id", F.lit(1)))
        .dropna()
        .groupBy("id")
        .agg(F.max("level"))
    )
