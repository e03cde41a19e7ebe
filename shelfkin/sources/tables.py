"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from shelfkin.sources import files

NAME_VALUE_PAIRS_TYPE = "array<struct<name:string,value:string>>"
LINES_SCHEMA = "seq long, file_name string, line_no long, raw_line string"

SCHEMAS = {
    "books": "seq long, id long, title string, tags string",
    "ratings": "seq long, book_id long, user_id long, rating double, status string",
    "book_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "broker_frames": "seq long, queue string, kind string, message_id string, sent_at timestamp, "
    f"received_at timestamp, headers {NAME_VALUE_PAIRS_TYPE}, body string",
    "rec_requests": "request_id long, route string, book_id string, num_recs string, requested_at timestamp",
    "service_calls": "call_id long, route string, clean_up string, called_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_landing(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a landing folder, with the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(landing_dir))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table in place. Uses a glob path because the file source accepts a single file only in that form."""
    return stream_landing(spark, table_path(folder, f"{{{name}}}"), name)
