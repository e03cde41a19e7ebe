"""Column expressions that handle document edge cases: null text, and null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ["doc", "tag"]
COPIES_PER_TASK = 10_000


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_bytes(text: str | Column = "text") -> Column:
    return text_or_empty(text).cast("binary")


def id_sort_key() -> Column:
    """Return `doc_id` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def document_key() -> list[Column]:
    """Return the non-null `DOC_KEY_COLUMNS`, which sort by id and distinguish different texts that share an id."""
    return [
        id_sort_key().alias("doc"),
        F.xxhash64(F.isnull("doc_id"), text_or_empty()).alias("tag"),
    ]


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid clashes with temporary columns. Unpack with `select("row.*")`."""
    return F.struct("*").alias("row")


def row_hash() -> Column:
    """Hash the `row_struct` column, regardless of its field types, for use as a deterministic tiebreaker."""
    return F.xxhash64(F.col("row").cast("string"))


def repeat_rows(df: DataFrame, count_col: str, max_count: int) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based `copy` index. No count may exceed `max_count`.

    Very large counts are split into blocks and expanded across multiple tasks.
    """
    positive_df = df.filter(F.col(count_col) > 0)
    blocks_df = positive_df.filter(F.col(count_col) <= COPIES_PER_TASK).withColumn(
        "copy", F.lit(0)
    )
    if max_count > COPIES_PER_TASK:
        block_starts = F.explode(
            F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_TASK))
        )
        skewed_df = positive_df.filter(F.col(count_col) > COPIES_PER_TASK).withColumn(
            "copy", block_starts
        )
        blocks_df = blocks_df.union(
            skewed_df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, "copy"
            )
        )
    last_index = F.least(F.col("copy") + COPIES_PER_TASK, F.col(count_col)) - 1
    return blocks_df.withColumn("copy", F.explode(F.sequence("copy", last_index)))
