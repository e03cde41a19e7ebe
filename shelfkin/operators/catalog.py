"""Transformations on the catalog, an append-only log of `(seq, id, title, tags)` with a new row for each update.

`seq` is the arrival order. A catalog whose duplicate rows have been merged also has `first_seq`,
in which case `seq` is the row's latest arrival.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.text import clean_tags


def first_arrival_seq(df: DataFrame) -> Column:
    return F.col("first_seq" if "first_seq" in df.columns else "seq")


def normalize_tags(books: DataFrame) -> DataFrame:
    """Normalize the `tags` column, preserving nulls."""
    return books.withColumn("tags", clean_tags(F.col("tags")))


def drop_incomplete(books: DataFrame) -> DataFrame:
    """Drop rows with a null id, title or tags. Empty strings are kept."""
    return books.filter(
        F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("tags").isNotNull()
    )


def limit_complete_rows(books: DataFrame, limit: int) -> DataFrame:
    """Keep the first `limit` complete rows, for a trial build. A limit of 0 or less keeps them all."""
    complete_rows = drop_incomplete(books)
    return (
        complete_rows.orderBy(first_arrival_seq(books)).limit(limit)
        if limit > 0
        else complete_rows
    )


def clean_catalog(books: DataFrame) -> DataFrame:
    """Deduplicate complete rows by id, keeping the earliest title and the latest tags, and normalize the tags."""
    deduplicated = (
        drop_incomplete(books)
        .groupBy("id")
        .agg(
            F.min_by("title", first_arrival_seq(books)).alias("title"),
            F.max_by("tags", "seq").alias("tags"),
        )
    )
    return normalize_tags(deduplicated)


def get_book_ids(books: DataFrame) -> DataFrame:
    """Return the distinct ids of books with at least one complete row."""
    return drop_incomplete(books).select("id").distinct()
