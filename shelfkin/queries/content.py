"""Queries on the catalog and the content model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.analytics.explanations import explain_content
from shelfkin.operators import catalog
from shelfkin.operators.requests import attach_titles
from shelfkin.operators.tfidf import TermSettings, Vocabulary, count_terms
from shelfkin.plans.workspace import materialize
from shelfkin.queries.inputs import build_content_model
from shelfkin.similarity.lists import explode_lists
from shelfkin.sources.tables import read_table


def normalize_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog rows with normalized tags."""
    return catalog.normalize_tags(read_table(spark, folder, "books"))


def drop_incomplete_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog rows that have an id, a title and tags."""
    return catalog.drop_incomplete(read_table(spark, folder, "books"))


def limit_catalog(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Return the first `limit` complete catalog rows with normalized tags, for a trial build."""
    return catalog.normalize_tags(
        catalog.limit_complete_rows(read_table(spark, folder, "books"), limit)
    )


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per book, with its first title and its latest tags, normalized."""
    return catalog.clean_catalog(read_table(spark, folder, "books"))


def item_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating row with its book's title."""
    ratings = read_table(spark, folder, "ratings").select("seq", "book_id", "user_id")
    return attach_titles(ratings, clean_catalog(spark, folder), "book_id")


def tag_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's term counts for n-grams of one to three words."""
    return count_terms(clean_catalog(spark, folder))


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary with each term's document frequency and smoothed inverse document frequency."""
    terms = Vocabulary.fit(
        materialize(clean_catalog(spark, folder)), TermSettings()
    ).terms
    return terms.select("term", F.col("holders").alias("doc_freq"), "idf")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's L2-normalized TF-IDF vector."""
    return build_content_model(spark, folder).weights.select("id", "term", "weight")


def content_similarity(
    spark: SparkSession, folder: str, threshold: float = 0.2
) -> DataFrame:
    """Return all book pairs with a tag similarity of at least `threshold`."""
    return build_content_model(spark, folder).similar_pairs(threshold)


def content_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's 98 nearest neighbors by tag similarity."""
    return explode_lists(build_content_model(spark, folder).neighbors())


def content_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return content neighbors from a cheaper approximate search that omits scores below 0.05."""
    return explode_lists(build_content_model(spark, folder).strong_neighbors())


def explain_content_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of shared terms and the top contributing term for each content recommendation."""
    model = build_content_model(spark, folder)
    return explain_content(model, materialize(model.neighbors(pad=False)))


def content_groups(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Return clusters of books connected by high tag similarity, such as the volumes of a series."""
    return build_content_model(spark, folder).groups(threshold)
