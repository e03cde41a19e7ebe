"""Algorithms on the neighbor graph, in which each book has an edge to each of its positive-score neighbors.

Every iteration is materialized to a scratch table, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding, round_score
from shelfkin.functions.text import tokenize
from shelfkin.operators.rating_model import RatingModel
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from shelfkin.similarity.lists import explode_lists, explode_related, truncate_by_score
from shelfkin.similarity.votes import rank_votes


def compute_pagerank(
    neighbor_lists: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each book's score-weighted PageRank (`mass`) and in-degree (`in_links`). Every book must have a list."""
    out_weight = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
    nodes, n_nodes = materialize_with_count(
        truncate_by_score(neighbor_lists).withColumn("total", out_weight)
    )
    state = nodes.withColumn("in_links", F.lit(0))
    mass = F.lit(1 / max(n_nodes, 1))
    for _ in range(steps):
        contributions = explode_lists(
            state.select(
                "rec_ids", "scores", F.try_divide(mass, "total").alias("per_score")
            )
        )
        inflows = contributions.groupBy(F.col("rec_id").alias("id")).agg(
            F.sum(F.col("score") * F.col("per_score")).alias("inflow"),
            F.count("*").alias("in_links"),
        )
        inflows, metrics = materialize_with_metrics(inflows, followed=F.sum("inflow"))
        # Redistribute the mass lost to damping and dangling nodes uniformly.
        teleport_mass = (1 - damping * (metrics["followed"] or 0.0)) / max(n_nodes, 1)
        state = nodes.join(inflows, "id", "left")
        mass = teleport_mass + damping * F.coalesce("inflow", F.lit(0.0))
    return state.select(
        F.col("id").alias("book_id"), mass.alias("mass"), "in_links"
    ).fillna(0, "in_links")


def find_shortest_paths(
    neighbor_lists: DataFrame, k: int = 20, max_hops: int = 3
) -> DataFrame:
    """For each book, return the `k` books with the lowest total path distance within `max_hops` edges.

    A shortest path from a book continues along a shortest path from one of its neighbors. Each iteration therefore
    extends lists of `k + 1` entries (one may cycle back to the source) instead of enumerating all paths.
    """
    # Encode each path score as one additive integer that orders by cost (in millionths), then by hop count.
    base = max_hops + 1

    def encode_edge_score(score: Column) -> Column:
        return -(F.rint((1 - score) * round_score.scale) * base + 1)

    one_hop = materialize(
        truncate_by_score(neighbor_lists).withColumn(
            "scores", F.transform("scores", encode_edge_score)
        )
    )
    edges = explode_lists(one_hop).select("id", F.col("rec_id").alias("via"), "score")
    paths = one_hop
    for _ in range(max_hops - 1):
        extended_paths = lookup(
            edges, paths.withColumnRenamed("id", "via"), "via"
        ).select(
            "id",
            "rec_ids",
            F.transform("scores", lambda path_score: path_score + F.col("score")).alias(
                "scores"
            ),
        )
        paths = materialize(
            rank_votes(
                one_hop.unionByName(extended_paths), k + 1, None, "max", Rounding(0)
            )
        )
    encoded_cost = (-F.col("score")).cast("long")
    return (
        explode_lists(paths)
        .filter(F.col("rank") <= k)
        .select(
            F.col("id").alias("book_id"),
            "rank",
            "rec_id",
            (F.floor(encoded_cost / base) / round_score.scale).alias("cost"),
            (encoded_cost % base).cast("int").alias("hops"),
        )
    )


def impute_tags(model: RatingModel, catalog: DataFrame) -> DataFrame:
    """Impute tags for each rated book without terms, copying them from a donor reached via its rating neighbors."""
    tagged = materialize(
        catalog.filter(F.size(tokenize(F.col("tags"))) > 0).select("id", "tags")
    )
    untagged_lists = model.neighbors(of=model.ids.join(tagged, "id", "anti"))
    return lookup(
        propagate_donors(untagged_lists, tagged),
        tagged.toDF("donor_id", "tags"),
        "donor_id",
        "left",
    ).select(
        F.col("id").alias("book_id"),
        "donor_id",
        "tags",
        F.col("step").alias("round_no"),
    )


def propagate_donors(neighbor_lists: DataFrame, donors: DataFrame) -> DataFrame:
    """Assign a donor to each book in `neighbor_lists` by breadth-first propagation from the ids in `donors`.

    The inputs must be disjoint. In each step, a book inherits the donor of its top-ranked positive-score neighbor
    that already has one. Returns `(id, donor_id, step)`, with nulls for unreachable books.
    """
    edges = materialize(explode_related(neighbor_lists).select("id", "rank", "rec_id"))
    state = neighbor_lists.select(
        "id",
        F.lit(None).cast("long").alias("donor_id"),
        F.lit(None).cast("int").alias("step"),
    )
    frontier = donors.select(F.col("id").alias("rec_id"), F.col("id").alias("donor_id"))
    step = 0
    while True:
        step += 1
        # An unassigned book has no neighbor assigned before the previous step, so joining the frontier is enough.
        candidates = (
            lookup(edges, frontier, "rec_id")
            .groupBy("id")
            .agg(F.min_by("donor_id", "rank").alias("offer"))
        )
        state, metrics = materialize_with_metrics(
            state.join(candidates, "id", "left").select(
                "id",
                F.coalesce("donor_id", "offer").alias("donor_id"),
                F.coalesce("step", F.when(F.col("offer").isNotNull(), step)).alias(
                    "step"
                ),
            ),
            n_reached=F.count_if(F.col("step") == step),
        )
        if not metrics["n_reached"]:
            return state
        frontier = state.filter(F.col("step") == step).select(
            F.col("id").alias("rec_id"), "donor_id"
        )
