"""Posting lists for high-frequency features, split into chunks that a search can safely prune.

Order all features from rare to common. A vector's suffix norm (`reach`) at a feature is the L2 norm of
its entries from that feature onwards. At the rarest feature two vectors share, the product of their suffix
norms is an upper bound on their dot product (Cauchy-Schwarz). A query with a known score threshold (`floor`)
therefore only needs the postings whose suffix norm is high enough to meet it, and no neighbour is lost.

The bound is from Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search With Prefix L-2 Norm
Bounds" (ICDE 2014).
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize

NUM_BOUND_BUCKETS = 1 << 16
# A score this far below a threshold can still round up to it.
ROUNDING_TOLERANCE = 5.1e-7


def may_reach_threshold(upper_bound: Column, threshold: Column) -> Column:
    return upper_bound >= threshold - ROUNDING_TOLERANCE


@dataclass(frozen=True)
class Postings:
    """Chunked posting lists.

    `holders` contains the postings, each with a `chunk` numbered from 0 by descending suffix norm.
    `levels` summarises ranges of chunks.
    """

    holders: DataFrame
    levels: DataFrame

    @classmethod
    def build(
        cls, postings: DataFrame, chunk_size: int, n_buckets: int = NUM_BOUND_BUCKETS
    ) -> "Postings":
        """Split `(feature, id, reach)` rows into chunks of about `chunk_size`.

        To avoid sorting a whole posting list in one task, postings are counted per narrow suffix norm
        bucket and then hash-distributed over the positions that their bucket covers.
        """
        bucketed = postings.withColumn("band", F.ceil(F.col("reach") * n_buckets))
        preceding_window = (
            Window.partitionBy("feature")
            .orderBy(F.desc("band"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        buckets = materialize(
            bucketed.groupBy("feature", "band")
            .agg(F.count("*").alias("width"))
            .withColumn(
                "start", F.coalesce(F.sum("width").over(preceding_window), F.lit(0))
            )
        )
        position = F.col("start") + F.pmod(F.xxhash64("id"), F.col("width"))
        chunked = materialize(
            lookup(bucketed, buckets, ["feature", "band"]).select(
                *postings.columns, F.floor(position / chunk_size).alias("chunk")
            )
        )
        # The number of chunks doubles with each level, so a feature has at most a few dozen levels.
        levels = chunked.groupBy(
            "feature", F.ceil(F.log2(F.col("chunk") + 1)).alias("level")
        ).agg(
            F.max("reach").alias("top_reach"),
            F.min("chunk").alias("first_chunk"),
            F.max("chunk").alias("last_chunk"),
        )
        return cls(chunked, materialize(levels))

    def route(self, probes: DataFrame) -> DataFrame:
        """Replicate each `(feature, reach, floor)` probe to every `chunk` that could meet its score threshold."""
        return (
            lookup(probes, self.levels, "feature")
            .filter(
                may_reach_threshold(F.col("reach") * F.col("top_reach"), F.col("floor"))
            )
            .select(
                *probes.columns,
                F.explode(F.sequence("first_chunk", "last_chunk")).alias("chunk")
            )
        )

    def route_to_spans(
        self, probes: DataFrame, width: int
    ) -> tuple[DataFrame, "Postings"]:
        """Like `route`, but replicate a probe only once per span of up to `width` chunks, keyed by its last `chunk`.

        Also returns the postings, each replicated to the few spans that can contain it.
        """
        levels = materialize(
            self.levels.groupBy("feature").agg(
                F.collect_list(F.struct("top_reach", "last_chunk")).alias("levels")
            )
        )
        candidate_levels = F.filter(
            "levels",
            lambda level: may_reach_threshold(
                F.col("reach") * level.top_reach, F.col("floor")
            ),
        )
        routed = (
            lookup(probes, levels, "feature")
            .withColumn("needed", F.array_max(candidate_levels["last_chunk"]))
            .withColumn(
                "start", F.explode(F.sequence(F.lit(0), "needed", F.lit(width)))
            )
            .select(
                *probes.columns,
                F.least(F.col("start") + width - 1, "needed").alias("chunk")
            )
        )
        chunk = F.col("chunk")
        level_ends = F.filter("levels.last_chunk", lambda last: last >= chunk)
        span_ends = F.array_distinct(
            F.transform(
                level_ends,
                lambda last: F.least(last, chunk - chunk % width + width - 1),
            )
        )
        span_postings = lookup(self.holders, levels, "feature").withColumn(
            "chunk", F.explode(span_ends)
        )
        return routed, replace(self, holders=span_postings.drop("levels"))
