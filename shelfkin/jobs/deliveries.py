"""Jobs that ingest or export ';'-separated files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.jobs.library import has_table, stored_table
from shelfkin.jobs.models import (
    ContentSettings,
    RatingSettings,
    ensure_content_model,
    ensure_rating_model,
)
from shelfkin.operators.merge import merge_distinct
from shelfkin.operators.ratings import sort_ratings_by_user
from shelfkin.plans.workspace import materialize, scratch_scope
from shelfkin.sources import delimited
from shelfkin.sources.delimited import CATALOG_LAYOUT, RATINGS_LAYOUT, CsvLayout
from shelfkin.sources.store import (
    PendingSnapshot,
    Snapshot,
    create_empty_df,
    publish_table,
)


@dataclass(frozen=True)
class Delivery:
    """A batch of input files, parsed into typed `rows` and `rejected` lines."""

    layout: CsvLayout
    rows: DataFrame
    rejected: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame, layout: CsvLayout) -> "Delivery":
        classified = _classify_and_materialize(lines, layout)
        return cls(
            layout,
            delimited.get_accepted_rows(classified, layout),
            delimited.rejected_lines(classified, layout),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, layout: CsvLayout
    ) -> "Delivery":
        """Read a folder of input files, or the latest export if the folder contains a published snapshot.

        If the snapshot also contains the table, it is read instead of the files. The table records when a duplicate
        row was first seen, so such a row is emitted at both its first and its last sequence number.
        """
        snapshot = Snapshot.open(spark, folder)
        if not snapshot.version:
            return cls.from_lines(delimited.read_lines(spark, folder), layout)
        if layout.table in snapshot:
            seq_numbers = F.explode(F.array_distinct(F.array("first_seq", "seq")))
            rows = snapshot.read(layout.table).select(
                seq_numbers.alias("seq"), *layout.columns
            )
        else:
            rows = delimited.read_written_files(
                spark, layout, snapshot.paths(layout.files)[0]
            )
        return cls(layout, rows, create_empty_df(spark, delimited.REJECTED_SCHEMA))

    def report_rejected(self, folder: str) -> None:
        publish_table(self.rejected, folder, self.layout.rejected)


def initialize_content_model(
    delivery: Delivery, model_folder: str, settings: ContentSettings = ContentSettings()
) -> str:
    """Publish the rejected catalog lines, then build or reuse the content model and its neighbor lists."""
    delivery.report_rejected(model_folder)
    return ensure_content_model(delivery.rows, model_folder, settings)


def initialize_rating_model(delivery: Delivery, model_folder: str) -> str:
    """Publish the rejected rating lines, then build or reuse the rating model and its neighbor lists."""
    delivery.report_rejected(model_folder)
    return ensure_rating_model(
        delivery.rows, model_folder, RatingSettings(save_lists=True)
    )


def merge_delivery(
    delivery: Delivery, data_folder: str, initial_folder: str | None = None
) -> DataFrame:
    """Append a delivery's new rows after any stored rows and return the merged table. Reruns add no rows."""
    spark = delivery.rows.sparkSession
    layout = delivery.layout
    pending = PendingSnapshot.open(spark, data_folder)
    with scratch_scope(spark):
        is_initial_load = not has_table(pending, layout, initial_folder)
        stored = (
            delivery.rows.limit(0)
            if is_initial_load
            else stored_table(pending, layout, initial_folder)
        )
        pending.write(
            layout.table, merge_distinct(stored, delivery.rows, repeats_are_news=False)
        )
        pending.write(layout.rejected, delivery.rejected)
        if layout.files in pending:
            delimited.write_files(
                pending.read(layout.table), layout, pending.reserve(layout.files)
            )
    return pending.publish().read(layout.table)


def audit_lines(
    catalog_lines: DataFrame, rating_lines: DataFrame, output_folder: str
) -> DataFrame:
    """Classify every input line, then publish and return the `audit` table. Rejected lines go to `quarantine`."""
    catalog = _classify_and_materialize(catalog_lines, CATALOG_LAYOUT)
    ratings = _classify_and_materialize(rating_lines, RATINGS_LAYOUT)
    pending = PendingSnapshot.open(catalog.sparkSession, output_folder)
    for table_name, build_table in (
        ("quarantine", delimited.rejected_lines),
        ("audit", delimited.audit_files),
    ):
        pending.write(
            table_name,
            build_table(catalog, CATALOG_LAYOUT).unionByName(
                build_table(ratings, RATINGS_LAYOUT)
            ),
        )
    return pending.publish().read("audit")


def export_files(rows: DataFrame, layout: CsvLayout, output_folder: str) -> str:
    """Replace a folder's exported files with `rows` in `seq` order and return the path of the new files."""
    pending = PendingSnapshot.open(rows.sparkSession, output_folder)
    path = pending.reserve(layout.files)
    delimited.write_files(rows, layout, path)
    pending.publish()
    return path


def export_ratings_by_user(ratings: DataFrame, output_folder: str) -> DataFrame:
    """Publish the deduplicated ratings, globally sorted by `position` when the files are read in name order."""
    with scratch_scope(ratings.sparkSession):
        return publish_table(
            sort_ratings_by_user(ratings).orderBy("position"),
            output_folder,
            "ratings_by_user",
        )


def _classify_and_materialize(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    classified = delimited.classify_lines(lines, layout)
    return materialize(
        classified.withColumn(
            "raw_line", F.when(F.col("verdict") != "accepted", F.col("raw_line"))
        )
    )
