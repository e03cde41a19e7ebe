"""The cosine contribution of high-frequency features, such as a user who rated most of the catalog.

Pairing all vectors that share such a feature is quadratic. Instead, each vector is first scored against the few with
the largest weights, which gives a lower bound on its k-th best score. Only pairs whose upper bound reaches that
threshold are then scored, and they are scored exactly. Data stays in long format, so no vector has to fit in one row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import lookup, top_k_per_key
from shelfkin.plans.workspace import materialize
from shelfkin.similarity.lists import top_k_entries, top_k_lists
from shelfkin.similarity.postings import Postings, may_reach_threshold

PAIR_KEYS = ["id", "rec_id"]
TIERS_PER_DOUBLING = 256


@dataclass(frozen=True)
class Crowds:
    """The `cells` of the high-frequency features, and a summary row in `profiles` for each vector that has any."""

    cells: DataFrame
    profiles: DataFrame
    chunk_size: int

    @classmethod
    def build(
        cls, cells: DataFrame, ordinary_cells: DataFrame, chunk_size: int
    ) -> "Crowds":
        negative_flags = (
            ordinary_cells.filter(F.col("weight") < 0)
            .groupBy("id")
            .agg(F.lit(True).alias("signed"))
        )
        profiles = cells.groupBy("id", "offered").agg(
            F.count("*").alias("n_crowds"),
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
            F.struct(
                *[
                    F.bit_xor(F.xxhash64(F.lit(seed), "feature", "weight"))
                    for seed in (1, 2)
                ]
            ).alias("shape"),
        )
        return cls(
            cells,
            materialize(
                profiles.join(negative_flags, "id", "left").fillna(False, "signed")
            ),
            chunk_size,
        )

    def complete(
        self,
        partial_scores: DataFrame,
        k: int,
        rounding: Rounding,
        min_shared: int | None,
        min_score: float,
    ) -> DataFrame:
        """Return top-k lists for vectors with high-frequency features, given `partial_scores` over ordinary features."""
        is_eligible = F.col("n_votes") >= (min_shared or 0)
        search_cells = materialize(self._members(k, min_shared or 0))
        non_positive = materialize(partial_scores.filter(F.col("score") <= 0))

        def score_pairs(known_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
            # A new pair's partial score counts only if it is in `known_pairs` or `non_positive`; otherwise the
            # total is an underestimate.
            new_pairs = new_pairs.select(*PAIR_KEYS).join(
                non_positive, PAIR_KEYS, "left"
            )
            aggregations = [
                F.coalesce(F.max(name), F.lit(0)).alias(name)
                for name in ("score", "n_votes")
            ]
            pairs = (
                known_pairs.select(*new_pairs.columns)
                .unionByName(new_pairs)
                .groupBy(*PAIR_KEYS)
                .agg(*aggregations)
            )
            totals = self._add_crowded_part(materialize(pairs))
            return totals.filter(is_eligible).withColumn(
                "score", rounding(F.col("score"))
            )

        seed_pairs = materialize(self._strongest_partners(search_cells, k))
        provisional = top_k_entries(
            score_pairs(
                top_k_entries(partial_scores.filter(is_eligible), k), seed_pairs
            ),
            k,
        )
        thresholds = provisional.filter(F.col("rank") == k).select(
            "id", F.col("score").alias("floor")
        )
        thresholds = materialize(
            self.profiles.select("id", "length")
            .join(thresholds, "id", "left")
            .fillna(-2.0, "floor")
        )

        candidate_norms = self.profiles.select(
            F.col("id").alias("rec_id"), F.col("length").alias("rec_length")
        )
        viable_pairs = lookup(
            lookup(partial_scores, thresholds, "id"), candidate_norms, "rec_id", "left"
        ).filter(
            may_reach_threshold(
                F.col("score") + F.col("length") * F.coalesce("rec_length", F.lit(0.0)),
                F.col("floor"),
            )
        )
        clamped_thresholds = thresholds.select(
            "id", F.greatest("floor", F.lit(min_score)).alias("floor")
        )
        final = score_pairs(
            viable_pairs,
            seed_pairs.unionByName(
                self._partners_in_reach(search_cells, clamped_thresholds)
            ),
        )
        return top_k_lists(final.drop("n_votes") if min_shared is None else final, k)

    def _members(self, k: int, min_shared: int) -> DataFrame:
        """Return the cells used for candidate generation, with their suffix norm (`reach`) and a `spare` flag.

        Vectors with identical high-frequency cells tie, and ties are broken by lowest id. All but the first `k + 1` are
        therefore redundant (`spare`), unless a negative ordinary weight (`signed`) could lower one of the first scores.
        """
        lowest_ids = top_k_per_key(
            self.profiles.filter("offered and not signed"), "shape", ["id"], k + 1
        )
        cutoffs = materialize(
            lowest_ids.filter(F.col("rank") == k + 1).select(
                "shape", F.col("id").alias("cutoff")
            )
        )
        flags = lookup(
            self.profiles.filter(F.col("n_crowds") >= min_shared),
            cutoffs,
            "shape",
            "left",
        ).select(
            "id",
            "signed",
            F.coalesce(F.col("id") > F.col("cutoff"), F.lit(False)).alias("spare"),
        )
        # Tiers order the features roughly by frequency and limit each vector's window to a few thousand rows.
        # The hash separates equally frequent features, which would otherwise all get the same loose bound.
        tier = F.floor(F.log2("holders")) * TIERS_PER_DOUBLING + F.pmod(
            F.xxhash64("feature"), TIERS_PER_DOUBLING
        )
        tiered = self.cells.withColumn("tier", tier)
        tier_window = Window.partitionBy("id").orderBy(F.desc("tier"))
        suffix_norms = (
            tiered.groupBy("id", "tier")
            .agg(F.sum(F.col("weight") * F.col("weight")).alias("squares"))
            .select(
                "id", "tier", F.sqrt(F.sum("squares").over(tier_window)).alias("reach")
            )
        )
        return lookup(
            tiered, materialize(suffix_norms.join(flags, "id")), ["id", "tier"]
        )

    def _strongest_partners(self, search_cells: DataFrame, k: int) -> DataFrame:
        keyed = search_cells.withColumn("side", _weight_sign())
        top_candidates = top_k_per_key(
            keyed.filter("offered"), "side", [F.abs("weight").desc(), "id"], k + 1
        )
        top_candidates = materialize(
            top_candidates.select("side", F.col("id").alias("rec_id"))
        )
        return (
            lookup(keyed.filter("asks"), top_candidates, "side")
            .filter("id != rec_id")
            .select(*PAIR_KEYS)
        )

    def _partners_in_reach(
        self, search_cells: DataFrame, thresholds: DataFrame
    ) -> DataFrame:
        posting_key = F.xxhash64(_weight_sign(), "spare").alias("feature")
        postings = Postings.build(
            search_cells.filter("offered").select(posting_key, "id", "reach"),
            self.chunk_size,
        )
        probes = (
            lookup(search_cells.filter("asks"), thresholds, "id")
            .withColumn(
                "spare", F.explode(F.array_distinct(F.array(F.lit(False), "signed")))
            )
            .select(posting_key, "id", "reach", "floor")
        )
        routed = materialize(
            repartition_for_compute(postings.route(probes), "id", "feature", "chunk")
        )
        candidates = postings.holders.withColumnsRenamed(
            {"id": "rec_id", "reach": "rec_reach"}
        )
        return (
            lookup(routed, candidates, ["feature", "chunk"])
            .filter(
                may_reach_threshold(F.col("reach") * F.col("rec_reach"), F.col("floor"))
                & (F.col("id") != F.col("rec_id"))
            )
            .select(*PAIR_KEYS)
        )

    def _add_crowded_part(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's high-frequency dot product by joining the shorter vector's cells to the longer one's."""
        counts = self.profiles.select("id", "n_crowds")
        with_counts = lookup(
            lookup(pairs.select(*PAIR_KEYS), counts, "id"),
            counts.toDF("rec_id", "rec_n_crowds"),
            "rec_id",
        )
        query_is_shorter = F.col("n_crowds") <= F.col("rec_n_crowds")
        oriented = with_counts.select(
            *PAIR_KEYS,
            F.when(query_is_shorter, F.col("id"))
            .otherwise(F.col("rec_id"))
            .alias("shorter"),
            F.when(query_is_shorter, F.col("rec_id"))
            .otherwise(F.col("id"))
            .alias("longer"),
        )
        cells = self.cells.select("id", "feature", "weight")
        shorter_cells = lookup(
            oriented, cells.toDF("shorter", "feature", "factor"), "shorter"
        )
        products = lookup(
            shorter_cells,
            cells.toDF("longer", "feature", "weight"),
            ["longer", "feature"],
        ).select(
            *PAIR_KEYS,
            (F.col("factor") * F.col("weight")).alias("score"),
            F.lit(1).alias("n_votes"),
        )
        totals = [F.sum(name).alias(name) for name in ("score", "n_votes")]
        return pairs.unionByName(products).groupBy(*PAIR_KEYS).agg(*totals)


def _weight_sign() -> Column:
    """Hash the feature and the sign of its weight into a join key, as only same-sign weights can increase a score."""
    return F.xxhash64("feature", F.col("weight") > 0)
