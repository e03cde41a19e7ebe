"""Read and write catalog and rating files: ';'-separated text with a header line.

Incoming files are dirty, so each line is validated independently and a malformed line never affects another.
Files exported by this module are well formed and may contain quoted line breaks, so they use Spark's CSV reader.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.delimited import (
    QUOTE,
    SEPARATOR,
    is_blank,
    split_fields,
    text_or_null,
)
from shelfkin.functions.evaluation import evaluate_once
from shelfkin.functions.numbers import parse_id, parse_rating
from shelfkin.plans.ordering import running_sum, with_running_aggregates
from shelfkin.plans.sizing import ensure_min_parallelism
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize

CSV_OPTIONS = {
    "sep": SEPARATOR,
    "quote": QUOTE,
    "escape": QUOTE,
    "lineSep": "\n",
    "header": True,
    "encoding": "UTF-8",
}
# Multiline CSV files are not splittable and are read by a single task, so cap the size of exported files.
ROWS_PER_FILE = 5_000_000
REJECTED_VERDICTS = ("bad_quoting", "too_long")
REJECTED_SCHEMA = (
    "dataset string, file_name string, line_no long, reason string, raw_line string"
)


@dataclass(frozen=True)
class CsvLayout:
    """The schema of one file type: its columns in positional order, their parsers, and which are required."""

    dataset: str
    table: str
    parsers: dict[str, Callable[[Column], Column]]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.parsers)

    @property
    def files(self) -> str:
        """The name under which exported files are published."""
        return f"{self.dataset}_files"

    @property
    def rejected(self) -> str:
        """The name under which rejected lines are published."""
        return f"{self.dataset}_rejected_lines"


CATALOG_LAYOUT = CsvLayout(
    dataset="catalog",
    table="books",
    parsers={"id": parse_id, "title": text_or_null, "tags": text_or_null},
    required=("id", "title", "tags"),
)
RATINGS_LAYOUT = CsvLayout(
    dataset="ratings",
    table="ratings",
    parsers={
        "book_id": parse_id,
        "user_id": parse_id,
        "rating": parse_rating,
        "status": text_or_null,
    },
    required=("book_id", "user_id"),
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files as `(seq, file_name, line_no, raw_line)`; `seq` orders by file name, then line."""
    return _with_record_numbers(spark.read.schema("raw_line string").text(str(folder)))


def classify_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add each line's `verdict` (skipped, bad_quoting, too_long or accepted), `n_fields` and typed columns."""
    verdict = (
        F.when((F.col("line_no") == 1) | is_blank(F.col("raw_line")), "skipped")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") > len(layout.parsers), "too_long")
        .otherwise("accepted")
    )
    typed_columns = [
        parse(F.get("fields", index)).alias(name)
        for index, (name, parse) in enumerate(layout.parsers.items())
    ]
    classified = F.struct(
        verdict.alias("verdict"),
        F.array_size("fields").alias("n_fields"),
        *typed_columns,
    )
    return (
        ensure_min_parallelism(lines, "seq")
        .withColumn("fields", evaluate_once(split_fields(F.col("raw_line"))))
        .withColumn("classified", evaluate_once(classified))
        .select(*lines.columns, "classified.*")
    )


def get_accepted_rows(classified: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the typed row of every accepted line, with its `seq`. Missing and unparseable values are null."""
    return classified.filter(F.col("verdict") == "accepted").select(
        "seq", *layout.columns
    )


def rejected_lines(classified: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the location, rejection reason and raw text of each rejected line."""
    return classified.filter(F.col("verdict").isin(*REJECTED_VERDICTS)).select(
        F.lit(layout.dataset).alias("dataset"),
        "file_name",
        "line_no",
        F.col("verdict").alias("reason"),
        "raw_line",
    )


def audit_files(classified: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count each file's lines by verdict, and the accepted lines that have too few fields or lack a required value."""
    is_accepted = F.col("verdict") == "accepted"
    is_missing_required = F.greatest(
        *[F.col(name).isNull() for name in layout.required]
    )
    return classified.groupBy(F.lit(layout.dataset).alias("dataset"), "file_name").agg(
        F.count("*").alias("n_lines"),
        *[
            F.count_if(F.col("verdict") == name).alias(f"n_{name}")
            for name in ("skipped", *REJECTED_VERDICTS, "accepted")
        ],
        F.count_if(is_accepted & (F.col("n_fields") < len(layout.parsers))).alias(
            "n_short"
        ),
        F.count_if(is_accepted & is_missing_required).alias("n_unusable"),
    )


def write_files(df: DataFrame, layout: CsvLayout, folder: str) -> None:
    """Write rows as CSV files to an empty folder. Reading the files in name order preserves `seq` order."""
    (
        df.orderBy("seq")
        .select(*layout.columns)
        .write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        .mode("append")
        .csv(
            folder,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def read_written_files(
    spark: SparkSession, layout: CsvLayout, folder: str, with_seq: bool = True
) -> DataFrame:
    """Read the output of `write_files`, adding a `seq` row number if `with_seq` is set."""
    schema = ", ".join(f"{name} string" for name in layout.columns)
    # With the default charToEscapeQuoteEscaping, the reader treats a NUL before a quote as an escape and drops it.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping=QUOTE
    )
    records = reader.csv(folder)
    if with_seq:
        records = _with_record_numbers(records).drop("file_name", "line_no")
    return records.withColumns(
        {name: parse(F.col(name)) for name, parse in layout.parsers.items()}
    )


def _with_record_numbers(records: DataFrame) -> DataFrame:
    """Assign sequential numbers to the records of a file scan without shuffling them.

    A large file is read in several blocks. Each record's offset within its block is known, so only a
    running sum over the ordered block sizes is needed.
    """
    indexed = materialize(
        records.select(
            "*",
            F.url_decode(
                F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    blocks = indexed.groupBy("path", "block").agg(
        F.min("place").alias("first_place"), F.count("*").alias("size")
    )
    blocks = with_running_aggregates(
        blocks, ["path", "block"], {"end": running_sum(F.col("size"))}
    )
    blocks = materialize(blocks.withColumn("start", F.col("end") - F.col("size")))
    file_starts = blocks.groupBy("path").agg(F.min("start").alias("file_start"))
    seq = F.col("start") + F.col("place") - F.col("first_place") + 1
    return lookup(
        indexed, materialize(blocks.join(file_starts, "path")), ["path", "block"]
    ).select(
        seq.alias("seq"),
        "file_name",
        (seq - F.col("file_start")).alias("line_no"),
        *records.columns,
    )
