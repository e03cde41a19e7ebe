"""Shared query inputs, built from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfkin.jobs.deliveries import Delivery
from shelfkin.operators import requests
from shelfkin.operators.content_model import N_CONTENT_NEIGHBORS, ContentModel
from shelfkin.operators.messages import get_valid_messages
from shelfkin.operators.rating_model import RatingModel
from shelfkin.plans.concurrency import run_concurrently
from shelfkin.plans.workspace import materialize
from shelfkin.sources.delimited import CATALOG_LAYOUT, RATINGS_LAYOUT
from shelfkin.sources.tables import read_table


def build_content_model(spark: SparkSession, folder: str) -> ContentModel:
    return ContentModel.fit(read_table(spark, folder, "books"))


def build_rating_model(spark: SparkSession, folder: str) -> RatingModel:
    return RatingModel.fit(read_table(spark, folder, "ratings"))


def build_neighbor_lists(
    spark: SparkSession, folder: str, n_content_neighbors: int = N_CONTENT_NEIGHBORS
) -> list[DataFrame]:
    """Return the padded content and rating neighbor lists. The content lists should be read only once."""
    return run_concurrently(
        spark,
        lambda: build_content_model(spark, folder).neighbors(n_content_neighbors),
        lambda: build_rating_model(spark, folder).neighbors(),
    )


def known_books(spark: SparkSession, folder: str) -> DataFrame:
    return requests.known_books(
        read_table(spark, folder, "books"), read_table(spark, folder, "ratings")
    )


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_messages(read_table(spark, folder, "broker_frames"))


def load_catalog_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery.from_lines(read_table(spark, folder, "book_lines"), CATALOG_LAYOUT)


def load_rating_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery.from_lines(
        read_table(spark, folder, "rating_lines"), RATINGS_LAYOUT
    )
