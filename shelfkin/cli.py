"""Command-line interface with one subcommand per job.

Each command function takes the SparkSession followed by its CLI arguments. Parameters without a default
become positional arguments, and the rest become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfkin.analytics.history import RatingConflictError, find_rating_conflicts
from shelfkin.jobs import deliveries, models, queues, serving, storage, updates
from shelfkin.jobs.deliveries import Delivery
from shelfkin.jobs.library import read_library, stored_table
from shelfkin.operators.messages import (
    to_catalog_rows,
    get_valid_messages,
    to_rating_rows,
)
from shelfkin.queries.registry import QUERIES
from shelfkin.session import get_session
from shelfkin.sources.delimited import CATALOG_LAYOUT, RATINGS_LAYOUT, read_lines
from shelfkin.sources.store import Snapshot
from shelfkin.sources.tables import SCHEMAS, stream_landing
from shelfkin.streaming import ingest, monitors, recommend, upserts
from shelfkin.streaming.sinks import append_to_table, run_available_now

LAYOUTS = {layout.dataset: layout for layout in (CATALOG_LAYOUT, RATINGS_LAYOUT)}
# Streaming jobs whose only input is the stream of broker frames.
FRAME_JOBS = {
    "errors": lambda frames, folder: append_to_table(
        ingest.failed_frames(frames), folder
    ),
    "catalog-rows": lambda frames, folder: append_to_table(
        to_catalog_rows(get_valid_messages(frames)), folder
    ),
    "rating-rows": lambda frames, folder: append_to_table(
        to_rating_rows(get_valid_messages(frames)), folder
    ),
    "first-deliveries": ingest.drop_redeliveries,
    "queue-health": monitors.queue_health,
    "trending": monitors.trending_books,
}
# Streaming jobs that are initialized from a stored table.
TABLE_JOBS = {
    "catalog": (upserts.upsert_catalog, CATALOG_LAYOUT),
    "ratings": (upserts.upsert_ratings, RATINGS_LAYOUT),
    "rating-neighbors": (upserts.maintain_rating_neighbors, RATINGS_LAYOUT),
    "early-ratings": (monitors.early_ratings, CATALOG_LAYOUT),
}
CHOICES = {
    "dataset": LAYOUTS,
    "product": FRAME_JOBS,
    "table": TABLE_JOBS,
    "name": QUERIES,
}


@dataclass(frozen=True)
class Landing:
    """The landing folder, trigger interval and micro-batch size of a streaming command."""

    folder: str
    every: str | None
    files_per_batch: int | None

    def stream(self, spark: SparkSession, table: str = "broker_frames") -> DataFrame:
        return stream_landing(spark, self.folder, table, self.files_per_batch)

    def run(self, writer: DataStreamWriter) -> None:
        if self.every:
            writer.trigger(processingTime=self.every).start().awaitTermination()
        else:
            run_available_now(writer)


def start_content(
    spark: SparkSession, catalog_files: str, model_folder: str, limit: int = 0
) -> None:
    """Build or reuse the content model from a folder of catalog files."""
    delivery = Delivery.from_folder(spark, catalog_files, CATALOG_LAYOUT)
    action = deliveries.initialize_content_model(
        delivery, model_folder, models.ContentSettings(limit=limit)
    )
    print(f"Content model {action}; {delivery.rejected.count()} lines rejected.")


def start_ratings(spark: SparkSession, rating_files: str, model_folder: str) -> None:
    """Build or reuse the rating model from a folder of rating files."""
    delivery = Delivery.from_folder(spark, rating_files, RATINGS_LAYOUT)
    action = deliveries.initialize_rating_model(delivery, model_folder)
    print(f"Rating model {action}; {delivery.rejected.count()} lines rejected.")


def serve(
    spark: SparkSession,
    requests: str,
    model_folder: str,
    output_folder: str,
    data_folder: str = "",
) -> None:
    """Serve a Parquet table of requests and export JSON Lines too. Missing models are built from the data folder."""
    tables = read_library(spark, data_folder) if data_folder else ()
    request_rows = spark.read.schema(SCHEMAS["rec_requests"]).parquet(requests)
    responses = serving.export_json(
        serving.serve_requests(request_rows, model_folder, output_folder, *tables),
        output_folder,
    )
    print(f"{responses.count()} requests answered.")


def receive(spark: SparkSession, landing: Landing, log_folder: str) -> None:
    """Decode the broker frames in a landing folder into one log per queue and an error log."""
    landing.run(ingest.receive_messages(landing.stream(spark), log_folder))


def check_messages(
    spark: SparkSession, log_folder: str, output_folder: str, clean_up: str = "false"
) -> None:
    """Report the pending messages; `--clean-up true` also clears them."""
    queues.check_messages(spark, log_folder, output_folder, clean_up).show()


def check_conflicts(spark: SparkSession, log_folder: str, data_folder: str) -> None:
    """Fail if the stored and pending ratings contain a conflict for any (book, user) pair."""
    _, ratings = read_library(spark, data_folder)
    find_rating_conflicts(
        ratings,
        to_rating_rows(queues.Backlog.open(spark, log_folder).messages()),
        strict=True,
    )
    print("No conflicts.")


def apply_updates(
    spark: SparkSession, log_folder: str, data_folder: str, clean_up: str = "false"
) -> None:
    """Merge the pending messages into the stored tables; `--clean-up true` also clears them."""
    print(
        f"The data folder is at version {updates.apply_updates(spark, log_folder, data_folder, clean_up).version}."
    )


def rebuild(spark: SparkSession, data_folder: str, model_folder: str) -> None:
    """Recompute both models from the stored tables."""
    models.rebuild_models(spark, data_folder, model_folder).show()


def cycle(
    spark: SparkSession,
    landing: str,
    requests: str,
    initial_folder: str,
    service_folder: str,
) -> None:
    """Ingest messages, apply updates, rebuild the models and serve requests in one run."""
    frames = stream_landing(spark, landing, "broker_frames")
    request_rows = spark.read.schema(SCHEMAS["rec_requests"]).parquet(requests)
    print(
        f"{updates.run_cycle(frames, request_rows, service_folder, initial_folder).count()} requests answered."
    )


def merge(
    spark: SparkSession, dataset: str, delivered_files: str, data_folder: str
) -> None:
    """Merge a folder of input files into a stored table."""
    merged = deliveries.merge_delivery(
        Delivery.from_folder(spark, delivered_files, LAYOUTS[dataset]), data_folder
    )
    print(f"{merged.filter('n_stored = 0').count()} rows added.")


def export(
    spark: SparkSession, dataset: str, data_folder: str, output_folder: str
) -> None:
    """Export a stored table as ';'-separated files and print the output path."""
    layout = LAYOUTS[dataset]
    print(
        deliveries.export_files(
            stored_table(Snapshot.open(spark, data_folder), layout),
            layout,
            output_folder,
        )
    )


def audit(
    spark: SparkSession, catalog_files: str, rating_files: str, output_folder: str
) -> None:
    """Audit every line of the catalog and rating input files."""
    deliveries.audit_lines(
        read_lines(spark, catalog_files), read_lines(spark, rating_files), output_folder
    ).show()


def derive(
    spark: SparkSession, product: str, landing: Landing, output_folder: str
) -> None:
    """Derive a table from the stream of broker frames."""
    landing.run(FRAME_JOBS[product](landing.stream(spark), output_folder))


def maintain(
    spark: SparkSession,
    table: str,
    landing: Landing,
    data_folder: str,
    output_folder: str,
) -> None:
    """Initialize a table from the stored data and update it incrementally from the stream of broker frames."""
    job, layout = TABLE_JOBS[table]
    stored = stored_table(Snapshot.open(spark, data_folder), layout)
    landing.run(job(landing.stream(spark), stored, output_folder))


def place_new_books(
    spark: SparkSession, landing: Landing, model_folder: str, output_folder: str
) -> None:
    """Compute tag-based neighbors for new books using the saved content model."""
    model = models.load_content_model(Snapshot.open(spark, model_folder))
    landing.run(
        recommend.new_book_neighbors(landing.stream(spark), model, output_folder)
    )


def serve_stream(
    spark: SparkSession, landing: Landing, model_folder: str, output_folder: str
) -> None:
    """Serve each request in a landing folder exactly once, using the saved models."""
    snapshot = Snapshot.open(spark, model_folder)
    content_model = models.load_content_model(snapshot)
    rating_model = models.load_rating_model(snapshot)
    landing.run(
        recommend.serve_requests(
            landing.stream(spark, "rec_requests"),
            content_model,
            rating_model,
            output_folder,
        )
    )


def query(spark: SparkSession, name: str, table_folder: str, output: str = "") -> None:
    """Run a predefined query and show its first rows, or write the full result to a new Parquet folder."""
    result = QUERIES[name](spark, table_folder)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def tables(spark: SparkSession, folder: str) -> None:
    """Print the paths of the current tables in an output folder."""
    snapshot = Snapshot.open(spark, folder)
    for name in snapshot.parts:
        print(name, *snapshot.paths(name), sep="\t")


def superseded(spark: SparkSession, folder: str) -> None:
    """Print the part folders that are safe to delete because they hold only replaced tables or cleared messages."""
    for path in storage.find_superseded_parts(spark, folder).values():
        print(path)


COMMANDS: tuple[Callable[..., None], ...] = (
    start_content,
    start_ratings,
    serve,
    receive,
    check_messages,
    check_conflicts,
    apply_updates,
    rebuild,
    cycle,
    merge,
    export,
    audit,
    derive,
    maintain,
    place_new_books,
    serve_stream,
    query,
    tables,
    superseded,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfkin", description="Item-to-item book recommendations as Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    if "every" in arguments:
        arguments["landing"] = Landing(
            arguments["landing"],
            arguments.pop("every"),
            arguments.pop("files_per_batch"),
        )
    try:
        arguments.pop("command")(get_session(), **arguments)
    except (FileNotFoundError, FileExistsError, RatingConflictError) as error:
        raise SystemExit(f"shelfkin: {error}") from error


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        choices = CHOICES.get(parameter.name)
        parser.add_argument(
            parameter.name,
            choices=choices,
            metavar=parameter.name,
            help=choices and "%(choices)s",
        )
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, type=parameter.annotation, default=parameter.default
        )
    if parameter.annotation is Landing:
        parser.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute'; by default, end",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="work off a backlog in batches of this many files",
        )
