"""Queries that read, merge and write semicolon-delimited CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfkin.jobs import deliveries
from shelfkin.plans.workspace import new_scratch_path
from shelfkin.queries.inputs import load_catalog_delivery, load_rating_delivery
from shelfkin.sources.delimited import (
    CATALOG_LAYOUT,
    RATINGS_LAYOUT,
    CsvLayout,
    get_accepted_rows,
    classify_lines,
    read_written_files,
)
from shelfkin.sources.tables import read_table


def scan_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the catalog CSV files into typed rows."""
    return get_accepted_rows(
        classify_lines(read_table(spark, folder, "book_lines"), CATALOG_LAYOUT),
        CATALOG_LAYOUT,
    )


def scan_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rating CSV files into typed rows."""
    return get_accepted_rows(
        classify_lines(read_table(spark, folder, "rating_lines"), RATINGS_LAYOUT),
        RATINGS_LAYOUT,
    )


def csv_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the skipped, rejected, accepted, short and unusable lines in each file."""
    catalog_lines, rating_lines = (
        read_table(spark, folder, name) for name in ("book_lines", "rating_lines")
    )
    return deliveries.audit_lines(
        catalog_lines, rating_lines, new_scratch_path(spark, "audit")
    )


def write_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog to CSV and read it back as the next startup would."""
    return _round_trip_csv(spark, folder, CATALOG_LAYOUT)


def write_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ratings to CSV and read them back as the next startup would."""
    return _round_trip_csv(spark, folder, RATINGS_LAYOUT)


def merge_catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored catalog with the delivered files, counting each row's occurrences in both sources."""
    return _merge_with_stored(spark, folder, load_catalog_delivery(spark, folder))


def merge_ratings_export(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored ratings with the delivered files, counting each row's occurrences in both sources."""
    return _merge_with_stored(spark, folder, load_rating_delivery(spark, folder))


def sort_ratings_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the distinct non-zero ratings, globally sorted by user."""
    return deliveries.export_ratings_by_user(
        read_table(spark, folder, "ratings"), new_scratch_path(spark, "sorted")
    )


def _round_trip_csv(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    path = deliveries.export_files(
        read_table(spark, folder, layout.table),
        layout,
        new_scratch_path(spark, "export"),
    )
    return read_written_files(spark, layout, path, with_seq=False)


def _merge_with_stored(
    spark: SparkSession, folder: str, delivery: deliveries.Delivery
) -> DataFrame:
    return deliveries.merge_delivery(
        delivery, new_scratch_path(spark, "data"), folder
    ).drop("first_seq", "seq")
