"""Term-level explanations of the content model's recommendations."""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.analytics.shared_terms import explain_blocks
from shelfkin.functions.numbers import Rounding
from shelfkin.operators.content_model import ContentModel
from shelfkin.plans.sizing import MAX_TASKS
from shelfkin.plans.workspace import materialize_with_metrics
from shelfkin.similarity.lists import truncate_by_score

TERMS_PER_CHUNK = 1 << 17
TERMS_PER_BLOCK = 1 << 22
# The query rows of a full block are split across several tasks so that each task can sort in memory.
TASKS_PER_BLOCK = 6
EXPLANATIONS_SCHEMA = "id long, rec_id long, score double, n_shared long, top_term string, top_part double"
round_contribution = Rounding(9)


def explain_content(
    model: ContentModel,
    neighbor_lists: DataFrame,
    terms_per_piece: int = TERMS_PER_CHUNK,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """For each related (book, neighbor) pair, count the shared terms and find the top contributor to the score.

    Books are hash-partitioned into blocks of about `terms_per_block` terms. A query book's vector is shuffled once per
    block containing any of its neighbors, not once per neighbor. Within a block, pairs are compared in chunks of
    about `terms_per_piece` terms.
    """
    vectors, metrics = materialize_with_metrics(
        _collect_sorted_term_vectors(model), n_terms=F.sum(F.size("features"))
    )
    n_blocks = (metrics["n_terms"] or 0) // terms_per_block + 1
    n_slices = max(
        ceil(neighbor_lists.sparkSession.sparkContext.defaultParallelism / n_blocks),
        TASKS_PER_BLOCK,
    )

    def assign_block(book_id: Column) -> Column:
        return F.pmod(F.hash(book_id), F.lit(n_blocks))

    def is_in_block(_: Column, index: Column) -> Column:
        return F.col("homes")[index] == F.col("block")

    query_rows = (
        truncate_by_score(neighbor_lists.select("id", "rec_ids", "scores"))
        .join(vectors.drop("terms"), "id")
        .withColumn("homes", F.transform("rec_ids", assign_block))
        .withColumn("block", F.explode(F.array_distinct("homes")))
        .withColumns(
            {name: F.filter(name, is_in_block) for name in ("rec_ids", "scores")}
        )
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(n_slices)))
    )
    block_vectors = vectors.withColumn("block", assign_block(F.col("id")))
    block_vectors = block_vectors.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))
    )
    sort_key = 2 * (F.col("block") * n_slices + F.col("slice")) + F.col(
        "rec_ids"
    ).isNotNull().cast("int")
    rounding_kwargs = {
        "scale": round_contribution.scale,
        "offset": round_contribution.offset,
    }
    return (
        block_vectors.unionByName(query_rows, allowMissingColumns=True)
        .select(
            sort_key.alias("turn"),
            "id",
            "features",
            "weights",
            "terms",
            "rec_ids",
            "scores",
        )
        .repartitionById(
            min(n_blocks * n_slices, MAX_TASKS), F.shiftright("turn", 1).cast("int")
        )
        .sortWithinPartitions("turn", "id")
        .mapInArrow(
            partial(explain_blocks, terms_per_piece=terms_per_piece, **rounding_kwargs),
            EXPLANATIONS_SCHEMA,
        )
    )


def _collect_sorted_term_vectors(model: ContentModel) -> DataFrame:
    """Collect each book's shared terms in tie-break order: word count descending, then code point order."""
    term_struct = F.struct(
        (-F.col("n_words")).alias("shortness"), "term", "feature", "weight"
    )
    return (
        model.weights.filter(F.col("holders") > 1)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(term_struct)).alias("terms"))
        .selectExpr(
            "id",
            "terms.feature as features",
            "terms.weight as weights",
            "terms.term as terms",
        )
    )
