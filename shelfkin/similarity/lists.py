"""Neighbour lists: one row per item, as `(id, rec_ids, scores)` with both arrays in rank order.

Lists are bounded in length, so this layout shuffles, joins and stores far fewer rows than one row per entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_score
from shelfkin.plans.skew import top_k_per_key

LISTS_SCHEMA = "id long, rec_ids array<long>, scores array<double>"
# The smallest positive score after rounding.
MIN_RELATED_SCORE = 1 / round_score.scale
# Maps each array column to its column name after exploding.
ENTRY_COLUMN_NAMES = {
    "rec_ids": "rec_id",
    "scores": "score",
    "titles": "title",
    "n_votes": "n_votes",
    "sources": "source",
}


def explode_lists(lists: DataFrame) -> DataFrame:
    """Return one row per list entry, with a 1-based `rank`."""
    array_cols = [
        name
        for name in lists.columns
        if name in ENTRY_COLUMN_NAMES and name != "rec_ids"
    ]
    other_cols = [name for name in lists.columns if name not in ENTRY_COLUMN_NAMES]
    return lists.select(
        *other_cols, *array_cols, F.posexplode("rec_ids").alias("_index", "rec_id")
    ).select(
        *other_cols,
        (F.col("_index") + 1).alias("rank"),
        "rec_id",
        *[F.get(name, "_index").alias(ENTRY_COLUMN_NAMES[name]) for name in array_cols],
    )


def explode_related(lists: DataFrame) -> DataFrame:
    """Return one row per entry with a positive score, which excludes padding."""
    return explode_lists(lists).filter(F.col("score") > 0)


def truncate_by_score(
    lists: DataFrame, min_score: float = MIN_RELATED_SCORE
) -> DataFrame:
    """Truncate each list before its first entry that scores below `min_score`."""
    n_related = F.when(F.array_min("scores") >= min_score, F.size("scores")).otherwise(
        F.size(F.filter("scores", lambda score: score >= min_score))
    )
    truncated_cols = {
        name: F.slice(name, 1, "_n_related")
        for name in lists.columns
        if name in ENTRY_COLUMN_NAMES
    }
    return (
        lists.withColumn("_n_related", n_related)
        .withColumns(truncated_cols)
        .drop("_n_related")
    )


def top_k_entries(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs per item by score, breaking ties by `rec_id`."""
    return top_k_per_key(pairs, "id", [F.desc("score"), "rec_id"], k)


def top_k_lists(pairs: DataFrame, k: int) -> DataFrame:
    """Aggregate scored pairs into ranked lists of at most `k` entries."""
    column_map = {
        array: entry
        for array, entry in ENTRY_COLUMN_NAMES.items()
        if entry in pairs.columns
    }
    ranked = F.sort_array(F.collect_list(F.struct("rank", *column_map.values())))
    grouped = top_k_entries(pairs, k).groupBy("id").agg(ranked.alias("ranked"))
    return grouped.select(
        "id",
        *[F.col("ranked")[entry].alias(array) for array, entry in column_map.items()],
    )


def fill_missing_lists(ids: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one list per id, using an empty list for ids that are missing from `lists`."""
    coalesced_cols = {
        name: F.coalesce(name, F.array())
        for name in lists.columns
        if name in ENTRY_COLUMN_NAMES
    }
    return ids.select("id").join(lists, "id", "left").withColumns(coalesced_cols)


def get_lowest_ids(ids: DataFrame, n: int) -> list[int]:
    """Return the `n` lowest ids. They rank first among unrelated items, so they are used to pad short lists."""
    return [row.id for row in ids.select("id").orderBy("id").take(n)]


def id_array_literal(ids: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{int(value)}L' for value in ids)})").cast(
        "array<long>"
    )
