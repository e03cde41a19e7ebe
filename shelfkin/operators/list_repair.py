"""Incremental update of rating neighbor lists after a few books change, avoiding a full recompute.

A pair's score can only change if one of its two books changed, and any unchanged book missing from a list ranks below
its last entry. Merging a list's unchanged entries with the new scores is therefore exact down to that previous cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_rating_cosine
from shelfkin.operators.rating_model import RatingModel
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize_with_metrics
from shelfkin.similarity.baskets import Baskets
from shelfkin.similarity.lists import top_k_entries, explode_lists

N_PADDING_ENTRIES = 7


def repair_neighbor_lists(
    old_lists: DataFrame,
    changed_ids: DataFrame,
    partial_model: RatingModel,
    full_model: RatingModel,
    k: int,
    depth: int,
) -> DataFrame:
    """Return the padded neighbor lists that differ after an update to the cells of `changed_ids` only.

    `partial_model` must contain all cells of the users who rated a changed book. Each list keeps between `k` and
    `depth` exact entries; a list that would have fewer is recomputed from `full_model`.
    """
    query_flags = changed_ids.select("id", F.lit(True).alias("asks"))
    books, metrics = materialize_with_metrics(
        lookup(partial_model.vectors(), query_flags, "id", "left").fillna(
            False, "asks"
        ),
        lowest=F.min(F.when(F.col("asks"), F.col("id"))),
    )
    scores = Baskets.prepare(partial_model.values(), books).pair_scores()
    symmetric_pairs = F.inline(
        F.array(_pair_struct("id", "rec_id"), _pair_struct("rec_id", "id"))
    )
    new_scores = scores.select(
        symmetric_pairs, round_rating_cosine(F.col("score")).alias("score")
    ).filter("score > 0")
    new_scores = top_k_entries(
        new_scores.groupBy("id", "rec_id").agg(F.max("score").alias("score")), depth
    )

    # A list that extends into zero-score padding may need to include a changed book it has no pair score with.
    cutoff = F.try_element_at(_ranked_entries(), F.lit(-1))
    padding_may_change = (F.size("rec_ids") < k) | (
        cutoff >= _sortable_entry(F.lit(metrics["lowest"]).cast("long"), F.lit(0.0))
    )
    updates = (
        new_scores.select(
            "id", _sortable_entry(F.col("rec_id"), F.col("score")).alias("entry")
        )
        .unionByName(
            lookup(
                explode_lists(old_lists), changed_ids.toDF("rec_id"), "rec_id", "semi"
            ).select("id", "rec_id"),
            True,
        )
        .unionByName(old_lists.filter(padding_may_change).select("id"), True)
        .unionByName(query_flags, True)
        .groupBy("id")
        .agg(
            F.collect_list("entry").alias("new"),
            F.collect_list("rec_id").alias("moved"),
            F.max("asks").alias("asks"),
        )
    )
    unchanged = F.filter(
        _ranked_entries(), lambda entry: ~F.array_contains("moved", entry["rec_id"])
    )
    merged = F.concat(unchanged, F.filter("new", lambda entry: entry <= F.col("last")))
    ranked = F.slice(
        F.sort_array(F.when(F.col("asks"), F.col("new")).otherwise(merged)), 1, depth
    )
    needs_recompute = (F.size("ranked") < k) | (
        F.col("asks").isNull() & padding_may_change
    )
    lists, metrics = materialize_with_metrics(
        updates.join(old_lists, "id", "left")
        .withColumn("last", cutoff)
        .withColumn("ranked", ranked)
        .filter(needs_recompute | ~F.col("ranked").eqNullSafe(_ranked_entries()))
        .select("id", "ranked", needs_recompute.alias("is_short")),
        n_short=F.count_if("is_short"),
    )
    ranked_scores = F.transform("ranked", lambda entry: 0.0 - entry["cost"]).alias(
        "scores"
    )
    repaired = lists.filter("not is_short").select(
        "id", F.col("ranked.rec_id").alias("rec_ids"), ranked_scores
    )
    return (
        repaired.unionByName(full_model.neighbors(depth, of=lists.filter("is_short")))
        if metrics["n_short"]
        else repaired
    )


def _pair_struct(id_col: str, rec_id_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.col(rec_id_col).alias("rec_id"))


def _sortable_entry(rec_id: Column, score: Column) -> Column:
    """Build a struct that sorts by descending score, then ascending `rec_id`."""
    return F.struct((0.0 - score).alias("cost"), rec_id.alias("rec_id"))


def _ranked_entries() -> Column:
    return F.zip_with("rec_ids", "scores", _sortable_entry)
