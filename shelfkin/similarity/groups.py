"""Connected components of the similarity graph, computed without enumerating all pairs within a component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity.lists import explode_lists
from shelfkin.similarity.search import with_min_score
from shelfkin.similarity.tiles import TileScorer
from shelfkin.similarity.vectors import Vectors


def find_similar_groups(
    ids: DataFrame, vectors: Vectors, threshold: float
) -> DataFrame:
    """Return the `connected_components` of the graph linking pairs whose rounded score is at least `threshold`.

    Vectors with a high-frequency feature are first compared only with its top chunk, which already forms a large
    component. Edges are undirected, so the feature's largest component can skip the remaining search: any edge into it
    is found from the other endpoint. This optimization is from Sutton et al., "Optimizing Parallel Graph Connectivity
    Computation via Subgraph Sampling" (IPDPS 2018).
    """
    vectors, scorer = with_min_score(vectors, threshold), TileScorer.linking(
        vectors.sizes
    )
    links = scorer.within(vectors.in_tiles())
    if not vectors.has_crowds:
        return connected_components(ids, explode_lists(links))
    postings = vectors.crowd_postings(copies=None)
    top_chunk_links = scorer.against_chunks(
        vectors.at_crowds().withColumn("chunk", F.lit(0)), postings
    )
    groups = connected_components(
        ids, explode_lists(links.unionByName(top_chunk_links))
    )
    if postings.levels.filter(F.col("first_chunk") > 0).isEmpty():
        return groups

    membership = materialize(groups.select("id", "group_id"))
    grouped = vectors.joined(membership)
    feature_members = materialize(grouped.at_crowds())
    group_counts = feature_members.groupBy("feature", "group_id").count()
    largest_groups = materialize(
        group_counts.groupBy("feature").agg(
            F.max_by("group_id", "count").alias("group_id")
        )
    )
    postings = grouped.crowd_postings(1, "group_id")
    probes = postings.route(
        lookup(feature_members, largest_groups, ["feature", "group_id"], "anti")
    )
    remaining_links = explode_lists(
        scorer.against_chunks(materialize(probes), postings)
    )
    return connected_components(
        ids, remaining_links.select("id", "rec_id").union(membership)
    )


def connected_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return each id with its `group_id`, the lowest id reachable via `(id, rec_id)` links, and its `group_size`."""
    labeled = ids.join(find_min_reachable_ids(links), "id", "left")
    members = materialize(
        labeled.select("id", F.coalesce("group_id", "id").alias("group_id"))
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(members, sizes, "group_id").select("id", "group_id", "group_size")


def find_min_reachable_ids(links: DataFrame) -> DataFrame:
    """Return `(id, group_id)` with the lowest id reachable via `(id, rec_id)` links, omitting that lowest id's own row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (SoCC 2014), which converge in few iterations even for very long paths.
    """
    edges = links.select(
        F.greatest("id", "rec_id").alias("high"), F.least("id", "rec_id").alias("low")
    )
    previous_checksum = None
    while True:
        edges, checksum = materialize_with_metrics(
            edges.filter("high != low").distinct(),
            n_edges=F.count("*"),
            digest=F.bit_xor(F.xxhash64("high", "low")),
        )
        if checksum == previous_checksum:
            return edges.toDF("id", "group_id")
        previous_checksum = checksum
        edges = _small_star(materialize(_large_star(edges)))


def _min_neighbor(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the lowest id among the node and its neighbors."""
    with_min_neighbor = lookup(edges, _min_neighbor(edges, "low"), "low", "left")
    return with_min_neighbor.select(
        "high", F.coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to its lowest neighbor."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbor = lookup(edges, _min_neighbor(edges, "high"), "high")
    return with_min_neighbor.select(high.alias("high"), F.col("lowest").alias("low"))
