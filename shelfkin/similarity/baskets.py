"""Exact cosine search over vectors of any length and sign, such as a book's ratings.

A popular book's vector does not fit in one row, so the search uses an inverted index. The vectors that share a feature
(the books of one user) form a *basket*. Each pair in a basket yields a *vote*, the product of the two weights, and
a pair's votes sum to its cosine similarity. Features too frequent for a basket are handled by `crowds`.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding
from shelfkin.plans.ordering import join_top_n_rows, with_global_row_number
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity import votes
from shelfkin.similarity.blocks import MAX_COPIES_PER_PASS, find_nearest_in_blocks
from shelfkin.similarity.crowds import Crowds
from shelfkin.similarity.lists import (
    LISTS_SCHEMA,
    MIN_RELATED_SCORE,
    top_k_lists,
    explode_lists,
    fill_missing_lists,
    get_lowest_ids,
)
from shelfkin.similarity.shards import SLACK_STEPS, ShortlistConfig
from shelfkin.sources.store import create_empty_df

# If the selected vectors hold less than this fraction of all cells, it is cheaper to prune unused baskets first.
NARROW_SEARCH_FRACTION = 0.1
# Added to the score of an excluded pair; large enough to make any cosine negative.
EXCLUSION_PENALTY = -2.0


@dataclass(frozen=True)
class BasketConfig:
    """Tuning parameters that control how the work is partitioned. They do not affect results.

    A feature that occurs in more than `basket` vectors is high-frequency. If such features produce at most
    `votes_per_cell` votes per input cell in total, they are split and scored in full, which is still linear work.
    Otherwise they are pruned, in chunks of about `chunk` vectors. If the baskets alone produce more than
    `dense_votes_per_cell` votes per cell, the vectors are compared in blocks of about `block` cells instead.
    """

    basket: int = 4096
    votes_per_cell: int = 128
    chunk: int = 32
    spare_fillers: int = 24
    votes_per_task: int = votes.VOTES_PER_TASK
    dense_votes_per_cell: int = 128
    block: int = 1 << 20


@dataclass(frozen=True)
class Baskets:
    """A prepared search over cells `(id, feature, weight, asks, offered)`, split by feature frequency.

    `ordinary` holds the cells of regular features, and `crowded` those of any high-frequency features.
    `asks` flags the query vectors and `offered` the candidates. `n_cells` counts the values, and `n_votes` is an upper
    bound on the votes from ordinary baskets. `census` holds the number of vectors (`holders`) per feature.
    """

    values: DataFrame
    vectors: DataFrame
    ordinary: DataFrame
    crowded: DataFrame | None
    sizes: BasketConfig
    census: DataFrame
    n_cells: int
    n_votes: float

    @classmethod
    def prepare(
        cls,
        values: DataFrame,
        vectors: DataFrame,
        query_ids: DataFrame | None = None,
        candidate_ids: DataFrame | None = None,
        sizes: BasketConfig = BasketConfig(),
    ) -> "Baskets":
        """Prepare a search for `query_ids` among `candidate_ids`. Both hold distinct ids and default to all vectors.

        `values` has rows `(id, feature, value)`. `vectors` has `(id, n_cells, norm)` for every id, even empty vectors.
        Each value is divided by its `norm`, which must be at least the vector's L2 norm. If `vectors` has an `asks`
        or `offered` column, it is used when `query_ids` or `candidate_ids`, respectively, is omitted.
        """
        for role, selected_ids in (("asks", query_ids), ("offered", candidate_ids)):
            if selected_ids is not None:
                values, vectors = _assign_role_and_prune(
                    values, vectors, selected_ids, role
                )
            elif role not in vectors.columns:
                vectors = vectors.withColumn(role, F.lit(True))

        def normalize(rows: DataFrame, vectors: DataFrame) -> DataFrame:
            with_norms = lookup(
                rows, vectors.filter(F.col("norm") > 0), "id", counted_in="n_cells"
            )
            return with_norms.withColumn("weight", F.col("value") / F.col("norm")).drop(
                "n_cells"
            )

        frequency = F.col("holders")
        is_frequent = F.col("holders") > sizes.basket
        feature_counts, metrics = materialize_with_metrics(
            values.groupBy("feature").agg(F.count("*").alias("holders")),
            n_crowds=F.count_if(is_frequent),
            n_cells=F.sum(frequency),
            n_votes=F.sum(F.when(~is_frequent, frequency**2)),
        )
        stats = feature_counts, metrics["n_cells"] or 0, metrics["n_votes"] or 0
        if not metrics["n_crowds"]:
            return cls(values, vectors, normalize(values, vectors), None, sizes, *stats)
        frequent_features = materialize(feature_counts.filter(is_frequent))
        ordinary, frequent = (
            lookup(values, frequent_features, "feature", how, "holders")
            for how in ("anti", "inner")
        )
        frequent = materialize(
            repartition_for_compute(
                normalize(frequent, vectors).drop("value", "norm"), "id", "feature"
            )
        )
        slack = (
            F.floor(F.sqrt(F.sum(F.col("weight") * F.col("weight"))) * SLACK_STEPS) + 1
        )
        vectors_with_slack = materialize(
            vectors.join(frequent.groupBy("id").agg(slack.alias("slack")), "id", "left")
        )
        return cls(
            values,
            vectors,
            normalize(ordinary, vectors_with_slack),
            frequent,
            sizes,
            *stats,
        )

    def nearest(
        self,
        k: int,
        rounding: Rounding,
        min_shared: int | None = None,
        min_score: float = MIN_RELATED_SCORE,
        fillers: list[int] | None = None,
        excluded: DataFrame | None = None,
        shortcut: ShortlistConfig | None = None,
    ) -> DataFrame:
        """Return each query's top `k` among the candidates that share a feature with it and the padding ids `fillers`.

        Without a `shortcut`, a list is exact down to the positive `min_score`; below it, entries may be missing.
        `min_shared` requires that many shared features and reports their count in `n_votes`. The `excluded` pairs
        `(id, rec_id)` either score below 0 or are omitted.
        """
        if min_shared is None and not fillers and shortcut is None and self._is_dense():
            cells = self.ordinary.drop("value", "norm", "slack")
            cells = (
                cells
                if self.crowded is None
                else cells.unionByName(self.crowded.drop("holders"))
            )
            return find_nearest_in_blocks(
                cells, self.n_cells // self.sizes.block + 1, k, rounding, excluded
            )

        n_frequent_votes = self._crowd_votes()
        should_prune = n_frequent_votes > self.sizes.votes_per_cell * self.n_cells
        aggregator = _Poll(
            self, 0 if should_prune else n_frequent_votes, fillers, excluded
        )
        if not should_prune:
            return aggregator.lists(k, rounding, min_shared, shortcut)

        weights = self.ordinary.select("id", "weight")
        if excluded is not None:
            weights = weights.union(excluded.select("id", F.lit(EXCLUSION_PENALTY)))
        frequent = Crowds.build(self.crowded, weights, self.sizes.chunk)
        lists, partial_lists = aggregator.lists_and_contenders(
            k, rounding, min_shared, shortcut
        )
        members, others = (
            lookup(partial_lists, frequent.profiles.select("id"), "id", how)
            for how in ("semi", "anti")
        )
        completed = frequent.complete(
            materialize(explode_lists(members).drop("rank")),
            k,
            rounding,
            min_shared,
            min_score,
        )
        remaining = votes.totals_to_top_k_lists(
            explode_lists(others).drop("rank"), k, rounding, min_shared
        )
        return lists.unionByName(completed).unionByName(remaining)

    def nearest_padded(self, k: int, rounding: Rounding) -> DataFrame:
        """Return each query's top `k` among all candidates. Unrelated ones score 0 and rank above negative scores."""
        candidate_ids = self.vectors.filter("offered").select("id")
        n_padding_ids = k + 1 + self.sizes.spare_fillers
        padding_ids = get_lowest_ids(candidate_ids, n_padding_ids)
        lists = self.nearest(k, rounding, fillers=padding_ids)
        if len(padding_ids) < n_padding_ids:
            return materialize(fill_missing_lists(self.vectors.filter("asks"), lists))

        # If too many padding ids score below 0, a list runs out of padding and may miss an unrelated candidate.
        last_score = F.get("scores", k - 1)
        last_id = F.get("rec_ids", k - 1)
        is_overrun = (last_score < 0) | (
            (last_score == 0) & (last_id > padding_ids[-1])
        )
        lists, metrics = materialize_with_metrics(
            lists, n_overrun=F.count_if(is_overrun)
        )
        if not metrics["n_overrun"]:
            return lists
        recomputed = self._padded_from_all(
            materialize(lists.filter(is_overrun).select("id")),
            candidate_ids,
            k,
            rounding,
        )
        return lists.filter(~is_overrun).unionByName(materialize(recomputed))

    def pair_scores(self) -> DataFrame:
        """Return unrounded `(id, rec_id, score, n_votes)` for every query-candidate pair that shares a feature."""
        return _Poll(self, self._crowd_votes()).totals()

    def _is_dense(self) -> bool:
        """Return whether to use block search.

        Large baskets justify it only if they would be copied to many shards or yield several votes per pair on average.
        """
        if self.n_votes <= self.sizes.dense_votes_per_cell * self.n_cells:
            return False
        return (
            self.n_votes > MAX_COPIES_PER_PASS * self.sizes.votes_per_task
            or self.n_votes > 2 * self.vectors.count() ** 2
        )

    def _crowd_votes(self) -> float:
        """Estimate how many votes the high-frequency features would produce without pruning."""
        if self.crowded is None:
            return 0
        return (
            self.crowded.filter("asks")
            .agg(F.sum(F.col("holders").cast("double")))
            .first()[0]
            or 0
        )

    def _padded_from_all(
        self, query_ids: DataFrame, candidate_ids: DataFrame, k: int, rounding: Rounding
    ) -> DataFrame:
        """Score all pairs for a small set of queries, padding with enough low ids to replace any negative scores."""
        unflagged = self.vectors.drop("asks", "offered")
        scored = materialize(
            Baskets.prepare(
                self.values, unflagged, query_ids, candidate_ids, self.sizes
            ).pair_scores()
        )
        pad_counts = scored.groupBy("id").agg(
            (F.count_if(F.col("score") < 0) + k + 1).alias("n_leading")
        )
        padding = join_top_n_rows(
            pad_counts, with_global_row_number(candidate_ids.toDF("rec_id"), ["rec_id"])
        ).filter("id != rec_id")
        candidates = scored.join(padding, ["id", "rec_id"], "full").fillna(0.0, "score")
        return top_k_lists(
            candidates.select("id", "rec_id", rounding(F.col("score")).alias("score")),
            k,
        )


@dataclass(frozen=True)
class _Poll:
    """Aggregates the votes from baskets, high-frequency features (unless `crowd_votes` is 0), padding and exclusions."""

    search: Baskets
    crowd_votes: float
    fillers: list[int] | None = None
    excluded: DataFrame | None = None

    def lists(
        self,
        k: int,
        rounding: Rounding,
        min_shared: int | None,
        shortcut: ShortlistConfig | None,
    ) -> DataFrame:
        sharded, skewed = self._dealt(in_parcels=True)
        lists = votes.rank_shared_votes(sharded, k, rounding, min_shared, shortcut)
        return (
            lists
            if skewed is None
            else lists.unionByName(
                votes.rank_skewed_votes(skewed, k, "sum", rounding, min_shared)
            )
        )

    def lists_and_contenders(
        self,
        k: int,
        rounding: Rounding,
        min_shared: int | None,
        shortcut: ShortlistConfig | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lists that high-frequency features cannot change, and partial scores for the remaining queries."""
        sharded, skewed = self._dealt(in_parcels=True, with_slack=True)
        ranked = votes.rank_shared_votes_with_slack(
            sharded, k, rounding, min_shared, shortcut
        )
        if skewed is not None:
            singleton_arrays = [
                F.array(name) for name in ("rec_id", "score", "n_votes")
            ]
            ranked = ranked.union(
                votes.aggregate_pair_scores(skewed).select(
                    "id", *singleton_arrays, F.lit(False)
                )
            )
        ranked = materialize(ranked)
        lists, partial_lists = (
            ranked.filter(condition).drop("is_final")
            for condition in ("is_final", "not is_final")
        )
        return lists.drop("n_votes") if min_shared is None else lists, partial_lists

    def totals(self) -> DataFrame:
        sharded, skewed = self._dealt(in_parcels=False)
        totals = votes.aggregate_pair_scores(votes.explode_shared_votes(sharded))
        return (
            totals
            if skewed is None
            else totals.unionByName(votes.aggregate_pair_scores(skewed))
        )

    def _asked_by(self, ids: DataFrame, include: bool) -> "_Poll":
        """Restrict the non-basket votes to queries in the distinct `ids`, or to the others if `include` is false."""
        flags = ids.select("id", F.lit(True).alias("marked"))
        is_query = F.col("asks") & (F.col("marked").isNotNull() == include)
        tables = {
            name: lookup(rows, flags, "id", "left")
            .withColumn("asks", is_query)
            .drop("marked")
            for name in ("vectors", "crowded")
            if (rows := getattr(self.search, name)) is not None
        }
        excluded = self.excluded and lookup(
            self.excluded, flags, "id", "semi" if include else "anti"
        )
        return replace(self, search=replace(self.search, **tables), excluded=excluded)

    def _dealt(
        self, in_parcels: bool, with_slack: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the shared votes partitioned into shards, and the exploded votes of any queries too large for a shard."""
        skewed_ids = self._busy_owners()
        baskets = self._baskets(skewed_ids, with_slack)
        unskewed = self if skewed_ids is None else self._asked_by(skewed_ids, False)
        # Each extra shard needs another copy of the large baskets, so avoid overestimating the padding votes.
        n_padding_votes = (
            len(self.fillers) * self.search.vectors.filter("asks").count()
            if self.fillers
            else 0
        )
        n_votes = self.search.n_votes + self.crowd_votes + n_padding_votes
        shared = unskewed._further_ballots()
        if with_slack:
            # A self-vote affects no score, but ensures that a query with only high-frequency features reaches its shard.
            query_ids = unskewed.search.crowded.filter("asks").select("id").distinct()
            shared = shared.union(
                votes.to_shared_votes(
                    query_ids.selectExpr("id", "array(id) rec_ids", "array(0d) scores")
                )
            )
        if not in_parcels:
            shared = shared.union(_build_basket_votes(baskets, "owns"))
        sharded = votes.in_shards(
            shared,
            n_votes,
            self.search.sizes.votes_per_task,
            baskets if in_parcels else None,
        )
        if skewed_ids is None:
            return sharded, None
        skewed = _build_basket_votes(baskets, "is_busy").union(
            self._asked_by(skewed_ids, True)._further_ballots()
        )
        return sharded, votes.explode_shared_votes(skewed)

    def _busy_owners(self) -> DataFrame | None:
        """Find skewed queries by summing their basket sizes, skipping those with too few cells to exceed the budget."""
        search = self.search
        budget = self.search.sizes.votes_per_task
        if search.n_cells <= budget:
            return None
        large_queries = search.vectors.filter(
            F.col("asks") & (F.col("n_cells") * search.sizes.basket > budget / 2)
        )
        cells = lookup(
            search.values,
            materialize(large_queries.select("id", "n_cells")),
            "id",
            "semi",
            "n_cells",
        )
        basket_sizes = search.census.filter(F.col("holders") <= search.sizes.basket)
        loads = cells.join(basket_sizes, "feature").select("id", "holders")
        if self.crowd_votes:
            loads = loads.union(search.crowded.filter("asks").select("id", "holders"))
        return votes.find_skewed_keys(
            loads.groupBy("id").agg(F.sum("holders").alias("load")), budget
        )

    def _baskets(self, skewed_ids: DataFrame | None, with_slack: bool) -> DataFrame:
        """Collect each feature's `cells`, sorted by id. Skewed and unskewed queries share this single shuffle."""
        cells = self.search.ordinary.filter("asks or offered")
        is_skewed = F.lit(False)
        if skewed_ids is not None:
            cells = lookup(
                cells, skewed_ids.withColumn("marked", F.lit(True)), "id", "left"
            )
            is_skewed = F.col("marked").isNotNull()
        fields = {
            "id": F.col("id").cast("long"),
            "value": F.col("value").cast("double"),
            "norm": F.col("norm").cast("double"),
            "offered": F.col("offered"),
            "slack": (
                F.coalesce("slack", F.lit(0)).cast("int") if with_slack else F.lit(0)
            ),
            "owns": F.col("asks") & ~is_skewed,
            "is_busy": F.col("asks") & is_skewed,
        }
        sorted_cells = F.sort_array(
            F.collect_list(
                F.struct(*[value.alias(name) for name, value in fields.items()])
            )
        )
        baskets = (
            repartition_for_compute(cells, "feature")
            .groupBy("feature")
            .agg(sorted_cells.alias("cells"))
        )
        return baskets.filter(F.array_contains("cells.offered", True))

    def _further_ballots(self) -> DataFrame:
        shared = votes.to_shared_votes(
            create_empty_df(self.search.values.sparkSession, LISTS_SCHEMA)
        )
        if self.crowd_votes:
            shared = shared.union(self._crowded_ballots())
        if self.fillers:
            padding_votes = votes.build_padding_votes(
                self.search.vectors.filter("asks"), self.fillers
            )
            shared = shared.union(votes.to_shared_votes(padding_votes))
        if self.excluded is not None:
            penalty_columns = {
                "rec_ids": F.array("rec_id"),
                "scores": F.array(F.lit(EXCLUSION_PENALTY)),
            }
            shared = shared.union(
                votes.to_shared_votes(self.excluded.withColumns(penalty_columns))
            )
        return shared

    def _crowded_ballots(self) -> DataFrame:
        """Split each high-frequency feature into basket-sized parts and join each part's queries to all of its parts."""
        sizes = self.search.sizes
        n_parts = F.ceil(F.col("holders") / sizes.basket)
        part = F.pmod(F.xxhash64("id"), n_parts).alias("part")
        parts = materialize(
            self.search.crowded.groupBy("feature", "holders", part).agg(
                _collect_queries(), _collect_candidates()
            )
        )
        queries = repartition_for_compute(
            parts.filter(F.size("owners") > 0), "feature", "part"
        )
        queries = queries.select(
            "feature",
            "owners",
            F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"),
        )
        rows_per_task = max(sizes.votes_per_task // sizes.basket, 1)
        return _to_shared_votes(
            lookup(
                queries,
                parts.drop("owners"),
                ["feature", "part"],
                rows_per_task=rows_per_task,
            )
        )


def _build_basket_votes(baskets: DataFrame, role: str) -> DataFrame:
    """Convert each basket to one row of votes, shared by the cells whose `role` flag is set."""

    def get_weight(cell: Column) -> Column:
        return cell["value"] / cell["norm"]

    query_cells = F.filter("cells", lambda cell: cell[role])
    queries = F.transform(
        query_cells,
        lambda cell: F.struct(cell["id"].alias("id"), get_weight(cell).alias("factor")),
    )
    return baskets.select(queries, "cells.id", F.transform("cells", get_weight)).toDF(
        "owners", "rec_ids", "scores"
    )


def _collect_queries() -> Column:
    return F.collect_list(
        F.when(F.col("asks"), F.struct("id", F.col("weight").alias("factor")))
    ).alias("owners")


def _collect_candidates() -> Column:
    return F.collect_list(F.when(F.col("offered"), F.struct("id", "weight"))).alias(
        "offers"
    )


def _to_shared_votes(baskets: DataFrame) -> DataFrame:
    return baskets.filter(F.size("offers") > 0).selectExpr(
        "owners", "offers.id as rec_ids", "offers.weight as scores"
    )


def _assign_role_and_prune(
    values: DataFrame, vectors: DataFrame, ids: DataFrame, role: str
) -> tuple[DataFrame, DataFrame]:
    """Set the `role` flag for `ids`. If they hold few cells, drop the features they lack before any shuffle."""
    flags = ids.select("id", F.lit(True).alias(role))
    vectors, metrics = materialize_with_metrics(
        vectors.join(flags, "id", "left").fillna(False, role),
        share=F.try_divide(
            F.sum(F.col("n_cells") * F.col(role).cast("int")), F.sum("n_cells")
        ),
    )
    if (metrics["share"] or 0) < NARROW_SEARCH_FRACTION:
        used_features = (
            lookup(values, vectors.filter(role).select("id"), "id", "semi")
            .select("feature")
            .distinct()
        )
        values = materialize(
            lookup(values, materialize(used_features), "feature", "semi")
        )
    return values, vectors
