"""Exact cosine similarity search over `vectors`.

Comparing all vectors that share a common feature would be quadratic, so they are first compared only with those that
have the highest suffix norm. This gives a score threshold for each list, which prunes nearly all other postings and
keeps most candidates out of the shuffle. Posting lists that fit in one task are pruned there (`sweeps`); larger ones
are pruned by chunk.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.plans.workspace import materialize, materialize_with_count
from shelfkin.similarity.lists import MIN_RELATED_SCORE, explode_lists, get_lowest_ids
from shelfkin.similarity.postings import Postings
from shelfkin.similarity.tiles import TileScorer, TileSearcher
from shelfkin.similarity.vectors import Vectors
from shelfkin.similarity.votes import (
    find_skewed_keys,
    build_packed_padding_votes,
    rank_votes,
)

# A weight negative enough to exclude any pair that shares the feature.
EXCLUSION_WEIGHT = -1e12


def nearest(
    vectors: Vectors,
    k: int,
    all_ids: DataFrame | None = None,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Return each vector's `k` nearest neighbours that meet its score threshold, optionally only for `query_ids`.

    If `all_ids` is given, every id gets a list, padded with unrelated ids at score 0.
    """
    depth = None
    if query_ids is None and vectors.has_crowds:
        vectors, depth = vectors.stretched(), max(vectors.sizes.crowded, 2 * k)
    queries, ids_to_pad = vectors, all_ids
    if query_ids is not None:
        query_ids = materialize(query_ids.select("id"))
        queries = replace(
            queries, rows=materialize(queries.rows.join(query_ids, "id", "semi"))
        )
        ids_to_pad = ids_to_pad and ids_to_pad.join(query_ids, "id", "semi")
    padding_votes = ids_to_pad and build_packed_padding_votes(
        ids_to_pad, get_lowest_ids(all_ids, k + 1)
    )
    postings = vectors.crowd_postings(copies=k + 1) if vectors.has_crowds else None
    return _search(
        queries,
        FrozenIndex(vectors, postings, k),
        skip_self=True,
        blanks=padding_votes,
        depth=depth,
    )


def similar_pairs(vectors: Vectors, threshold: float) -> DataFrame:
    """Return every pair `id < rec_id` whose rounded score is at least `threshold`, which must be positive."""
    vectors, scorer = with_min_score(vectors, threshold), TileScorer.best(
        None, vectors.sizes
    )
    matches = scorer.within(vectors.in_tiles())
    if vectors.has_crowds:
        # Duplicates share many high-frequency features. Penalize the rarer ones so a pair only matches at its rarest.
        suffix_weights = F.slice("weights", F.col("n_rarer") + 1, F.size("weights"))
        probes = vectors.at_crowds().withColumn(
            "weights",
            F.concat(
                F.array_repeat(F.lit(EXCLUSION_WEIGHT), "n_rarer"), suffix_weights
            ),
        )
        postings = vectors.crowd_postings(copies=None)
        matches = matches.unionByName(
            scorer.against_chunks(postings.route(probes), postings)
        )
    pairs = explode_lists(matches).filter(F.col("id") < F.col("rec_id"))
    return pairs.groupBy("id", "rec_id").agg(F.max("score").alias("score"))


def with_min_score(vectors: Vectors, threshold: float) -> Vectors:
    if threshold <= 0:
        raise ValueError(
            "The threshold must be above 0, or every pair of vectors would match."
        )
    return vectors.with_floor(F.lit(float(threshold)))


@dataclass(frozen=True)
class FrozenIndex:
    """A prebuilt index of stored vectors for `k`-nearest-neighbour queries."""

    vectors: Vectors
    postings: Postings | None
    k: int

    @classmethod
    def build(cls, vectors: Vectors, k: int) -> "FrozenIndex":
        return cls(
            vectors, vectors.crowd_postings(copies=k) if vectors.has_crowds else None, k
        )

    def nearest(self, weights: DataFrame) -> DataFrame:
        """Return the nearest indexed vectors for each query. `weights` must carry the index's feature statistics."""
        queries = replace(
            Vectors.gather(weights, self.vectors.sizes), n_packs=self.vectors.n_packs
        )
        return _search(queries, self, skip_self=False)


def _search(
    queries: Vectors,
    index: FrozenIndex,
    skip_self: bool,
    blanks: DataFrame | None = None,
    depth: int | None = None,
) -> DataFrame:
    """Rank the candidates from all tiles and chunks, plus any padding (`blanks`), in one shuffle of packed vote lists.

    When the index is searched against itself, `depth` members of each large tile are also used to derive thresholds.
    """
    k = index.k
    sizes = queries.sizes
    postings = index.postings
    is_self_join = queries is index.vectors
    scorer = TileSearcher(k, sizes, skip_self)
    counts = queries.rows.select("id", (F.size("entries") + 1).alias("n_ballots"))
    bound_dfs, lower_bounds, n_probes, effective_threshold = (
        [],
        None,
        0,
        F.greatest("proven", "floor", F.lit(MIN_RELATED_SCORE)),
    )
    if depth is not None:
        members = queries.in_tiles(for_shards=True, above=max(k, sizes.rare))
        bound_dfs.append(scorer.floors_within_shards(members, queries.n_copied, depth))
    if postings is not None:
        first_chunk_bounds = scorer.proving().against_chunks(
            queries.at_crowds().withColumn("chunk", F.lit(0)), postings
        )
        bound_dfs.append(
            first_chunk_bounds.selectExpr("id", "int(null) tile", "proven")
        )
    if bound_dfs:
        agg_exprs = F.max("proven").alias("proven"), F.collect_list("tile").alias(
            "long_tiles"
        )
        lower_bounds = materialize(
            reduce(DataFrame.union, bound_dfs)
            .repartition("id")
            .groupBy("id")
            .agg(*agg_exprs),
            compact=True,
        )

    def apply_lower_bounds(vectors: Vectors) -> Vectors:
        if lower_bounds is None:
            return vectors
        bounded = vectors.joined(lower_bounds).with_floor(effective_threshold)
        return replace(
            vectors, rows=materialize(bounded.rows.select(*vectors.rows.columns))
        )

    if is_self_join:
        # Also send a vector to tiles that cannot meet its own threshold, since other queries may need it there.
        thresholds = lower_bounds and lower_bounds.select(
            "id", F.explode("long_tiles").alias("tile"), F.col("proven").alias("floor")
        )
        vote_lists = scorer.within_shards(
            queries.in_tiles(for_shards=True), queries.n_copied, thresholds
        )
    else:
        vote_lists = scorer.packing().across(
            apply_lower_bounds(queries).in_tiles(), index.vectors.in_tiles()
        )
    if postings is not None:
        bounded_queries = apply_lower_bounds(queries.crowded_parts())
        probes, spans = postings.route_to_spans(
            bounded_queries.at_crowds(), max(sizes.askers // sizes.chunk, 1)
        )
        # As in tiles, a pair only needs its exact score at its rarest shared feature.
        suffix_cols = [
            F.slice(name, F.col("n_rarer") + 1, F.size(name)).alias(name)
            for name in ("features", "weights")
        ]
        probes, n_probes = materialize_with_count(
            probes.select("id", "feature", "chunk", *suffix_cols, "floor")
        )
        vote_lists = vote_lists.unionByName(
            scorer.packing().against_chunks(probes, spans)
        )
        counts = counts.union(probes.select("id", F.lit(1)))

    loads = counts.groupBy("id").agg((F.sum("n_ballots") * (k + 1)).alias("load"))
    may_be_skewed = (queries.longest + 1 + n_probes) * (k + 1) > sizes.votes_per_task
    skewed_keys = (
        find_skewed_keys(loads, sizes.votes_per_task) if may_be_skewed else None
    )
    return rank_votes(
        vote_lists if blanks is None else vote_lists.unionByName(blanks),
        k,
        skewed_keys,
        "max",
        skip_self=skip_self,
    )
