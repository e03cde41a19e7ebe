"""Queries that initialize, reuse and rebuild the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.jobs import deliveries, models
from shelfkin.operators.rating_model import to_distance_entries
from shelfkin.operators.requests import attach_titles
from shelfkin.plans.workspace import new_scratch_path
from shelfkin.queries.files import scan_catalog_csv, scan_ratings_csv
from shelfkin.queries.inputs import load_catalog_delivery, load_rating_delivery
from shelfkin.similarity.lists import explode_lists
from shelfkin.sources.store import Snapshot
from shelfkin.sources.tables import read_table


def content_model_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the content model from raw catalog files and return its saved neighbors with titles."""
    model_folder = new_scratch_path(spark, "models")
    deliveries.initialize_content_model(
        load_catalog_delivery(spark, folder), model_folder
    )
    model = models.load_content_model(Snapshot.open(spark, model_folder))
    neighbors = attach_titles(
        explode_lists(model.served_lists()), model.catalog, "rec_id"
    )
    return neighbors.select("id", "rank", "rec_id", "title", "score")


def rating_model_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the rating model from raw rating files and return its saved neighbors."""
    model_folder = new_scratch_path(spark, "models")
    deliveries.initialize_rating_model(
        load_rating_delivery(spark, folder), model_folder
    )
    return to_distance_entries(
        models.load_rating_model(Snapshot.open(spark, model_folder)).served_lists()
    )


def content_model_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Report three startups that share a model folder: two on the stored catalog, then one on the delivered files."""
    model_folder = new_scratch_path(spark, "models")
    books = read_table(spark, folder, "books")

    def run_startup(startup_number: int, catalog: DataFrame) -> DataFrame:
        action = models.ensure_content_model(catalog, model_folder)
        snapshot = Snapshot.open(spark, model_folder)
        n_books = F.lit(snapshot.read("catalog").count()).cast("long")
        return models.content_figures(snapshot).select(
            F.lit(startup_number), F.lit(action), n_books, "n_rows", "total"
        )

    results = (
        run_startup(1, books)
        .union(run_startup(2, books))
        .union(run_startup(3, scan_catalog_csv(spark, folder)))
    )
    return results.toDF("start_no", "action", "n_books", "n_rows", "score_sum")


def rating_model_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Report three startups that share a model folder: two on the stored ratings, then one on the delivered files."""
    model_folder = new_scratch_path(spark, "models")
    stored_ratings = read_table(spark, folder, "ratings")

    def run_startup(startup_number: int, ratings: DataFrame) -> DataFrame:
        action = models.ensure_rating_model(ratings, model_folder)
        return models.rating_figures(Snapshot.open(spark, model_folder)).select(
            F.lit(startup_number), F.lit(action), "*"
        )

    results = (
        run_startup(1, stored_ratings)
        .union(run_startup(2, stored_ratings))
        .union(run_startup(3, scan_ratings_csv(spark, folder)))
    )
    return results.toDF("start_no", "action", "n_books", "n_cells", "norm_sum")


def rebuild_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full rebuild of both models and return the status of each stage."""
    return models.rebuild_models(spark, folder, new_scratch_path(spark, "models"))
