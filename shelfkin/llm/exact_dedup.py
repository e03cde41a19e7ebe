"""Skew-safe exact deduplication using salted aggregation and only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of whitespace to a single space. Duplicates are
aggregated in three stages: within each input partition, by digest and salt, and then across salts. Even a text that
makes up a third of the corpus therefore reaches its final task as one row per salt. Every stage groups by the full
content as well as the digest, so a hash collision cannot merge two different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.documents import (
    id_sort_key,
    repeat_rows,
    row_hash,
    text_or_empty,
    row_struct,
)
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics

N_SALTS = 64
# Matches any run of whitespace except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_duplicate_groups(
    docs: DataFrame, n_salts: int = N_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, digest)` for every row, keeping the smallest id in each group.

    Null text is treated as empty, and a null id is kept only if its group has no non-null id. Fully duplicated rows
    count towards `group_size`, and exactly one row per group is marked `kept`. Empty input produces no rows.
    """
    texts = docs.select("doc_id", _normalized_content()).withColumn(
        "digest", digest(F.col("content"))
    )
    aggregated_df = _aggregate_salted(
        texts,
        n_salts,
        within_salts=[
            F.min("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        ],
        across_salts=[
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        ],
    )
    # If there are no digest collisions, rows can join to their group on the digest alone, without the text.
    join_keys = ["digest"]
    groups_df = materialize(aggregated_df.drop("content"))
    if not groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        join_keys = ["digest", "content"]
        groups_df = materialize(aggregated_df)
    members_df, metrics = materialize_with_metrics(
        texts.groupBy("doc_id", *join_keys).count(), most=F.max("count")
    )
    joined_df = lookup(
        repeat_rows(members_df, "count", metrics["most"] or 0),
        groups_df,
        join_keys,
        counted_in="group_size",
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 0)
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, n_salts: int = N_SALTS, digest: DigestFunction = F.xxhash64
) -> DataFrame:
    """Deduplicate `docs`, returning the row that `find_duplicate_groups` keeps for each group, unchanged.

    Ties on id and text are broken by a hash of all columns.
    """
    texts = docs.select(row_struct(), id_sort_key().alias("doc"), _normalized_content())
    ranked_df = texts.withColumns(
        {"digest": digest(F.col("content")), "rank": F.struct("doc", row_hash())}
    )
    min_rank_aggs = [F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank")]
    return _aggregate_salted(ranked_df, n_salts, min_rank_aggs, min_rank_aggs).select(
        "row.*"
    )


def _normalized_content() -> Column:
    return F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ").alias(
        "content"
    )


def _aggregate_salted(
    texts: DataFrame,
    n_salts: int,
    within_salts: list[Column],
    across_salts: list[Column],
) -> DataFrame:
    # All rows in a partition share a salt, so Spark's partial aggregation before the first shuffle is the local stage.
    salted_df = texts.withColumn("salt", F.spark_partition_id() % n_salts)
    per_salt_df = salted_df.groupBy("digest", "salt", "content").agg(*within_salts)
    return per_salt_df.groupBy("digest", "content").agg(*across_salts)
