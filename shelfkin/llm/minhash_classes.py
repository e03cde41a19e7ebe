"""Near-duplicate clustering: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Identical texts collapse into one node, and nodes whose fingerprints match on a band share a bucket. Buckets are split
into tiles of bounded size. Each tile is prefiltered by fingerprint, then the texts of the remaining rows are fetched
and compared. A tile emits at most one edge per row, and candidate pairs are never materialized as rows.

In a bucket that spans several tiles, members are first compared only with the bucket's pivot. This merges a large group
of near duplicates with one comparison each, so only members outside the largest group need comparing with all others.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import map_groups
from shelfkin.llm.documents import text_bytes
from shelfkin.llm.joins import apply_bloom_filter
from shelfkin.llm.minhash import MINHASH_DTYPE, fingerprint_texts
from shelfkin.llm.minhash_tiles import (
    TILE_KEY_COLUMNS,
    LshSettings,
    link_tiles,
    screen_tiles,
)
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity.groups import find_min_reachable_ids


def find_near_duplicate_classes(
    docs: DataFrame, banding: LshSettings = LshSettings()
) -> DataFrame:
    """Return `(doc_id, digest, class_id, class_size)` for every row, where `digest` comes from `text_digest`.

    Two texts are linked if the Jaccard similarity of their shingle sets meets the threshold. A class is a connected
    component of these links, identified by its smallest id. Texts without words, including null, form one class.
    `class_id` is null only if every id in the class is null. Rows that share an id are classified independently by
    their text. Empty input returns an empty DataFrame.
    """
    weight = F.greatest(
        F.ceil(F.length(text_bytes()) / banding.row_bytes), F.lit(1)
    ).alias("weight")
    texts = docs.select("doc_id", text_digest(), weight, "text")
    fingerprints = fingerprint_texts(
        texts, {"fingerprint": "text"}, banding.hasher, ["doc_id", "digest", "weight"]
    )
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("digest", "fingerprint", "weight")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    grouped_nodes = materialize(
        _with_group_id(
            nodes.drop("fingerprint"), _find_connected_groups(nodes, texts, banding)
        )
    )
    classes = grouped_nodes.groupBy("group_id").agg(
        F.min("first_id").alias("class_id"), F.sum("n_rows").alias("class_size")
    )
    labelled_docs = lookup(
        fingerprints,
        materialize(lookup(grouped_nodes, classes, "group_id")),
        "digest",
        counted_in="n_rows",
    )
    return labelled_docs.select("doc_id", "digest", "class_id", "class_size")


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32)).alias("digest")


def _with_group_id(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "id", "left").withColumn(
        "group_id", F.coalesce("group_id", "id")
    )


def _find_connected_groups(
    nodes: DataFrame, texts: DataFrame, banding: LshSettings
) -> DataFrame:
    """Return `(id, group_id)` for each node connected by verified links to a node with a smaller id."""
    band_bytes = banding.band_values * MINHASH_DTYPE.itemsize
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(banding.n_bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("fingerprint", F.col("band") * band_bytes + 1, band_bytes)
    )
    postings = bands.select(bucket.alias("bucket"), "band", "id", "weight")
    candidate_buckets, metrics = materialize_with_metrics(
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("n_nodes"),
            F.sum("weight").alias("load"),
            F.min("id").alias("pivot"),
        )
        .filter("n_nodes > 1"),
        heaviest=F.max("load"),
    )
    members = lookup(
        apply_bloom_filter(postings, candidate_buckets, ["bucket"]),
        candidate_buckets,
        "bucket",
        counted_in="n_nodes",
    )
    find_links = partial(
        _find_verified_links, nodes=nodes, texts=texts, banding=banding
    )
    all_rows = F.lit(True)
    bucket_weight = F.col("load")
    singletons = members.withColumn("group_id", F.col("id"))
    if (metrics["heaviest"] or 0) <= banding.tile_rows:
        return find_min_reachable_ids(
            find_links(singletons, (all_rows, bucket_weight), (all_rows, bucket_weight))
        )

    is_pivot = F.col("id") == F.col("pivot")
    pivot_groups = find_min_reachable_ids(
        find_links(
            singletons.filter(bucket_weight > banding.tile_rows),
            (~is_pivot, bucket_weight),
            (is_pivot, F.lit(1)),
        )
    )
    grouped_members = materialize(_with_group_id(members, pivot_groups))
    group_weights = grouped_members.groupBy("bucket", "group_id").agg(
        F.sum("weight").alias("share")
    )
    largest_groups = group_weights.groupBy("bucket").agg(
        F.max(F.struct("share", "group_id")).alias("largest")
    )
    unresolved_members = lookup(
        grouped_members, materialize(largest_groups), "bucket"
    ).filter(F.col("largest.share") < bucket_weight)
    outside_largest_group = F.col("group_id") != F.col(
        "largest.group_id"
    ), bucket_weight - F.col("largest.share")
    return find_min_reachable_ids(
        find_links(
            unresolved_members, outside_largest_group, (all_rows, bucket_weight)
        ).union(pivot_groups)
    )


def _find_verified_links(
    members: DataFrame,
    asking: tuple[Column, Column],
    offered: tuple[Column, Column],
    nodes: DataFrame,
    texts: DataFrame,
    banding: LshSettings,
) -> DataFrame:
    """Return verified links between the groups on the query side (`asking`) and the reference side (`offered`).

    Each side is a tuple of a row predicate and the side's total weight in the bucket.
    """
    tiled = _replicate_to_tiles(
        members.join(nodes.select("id", "digest", "fingerprint"), "id"),
        asking,
        offered,
        banding.tile_rows,
    )
    schema = tiled.drop("band", "fingerprint").schema
    candidates = materialize(
        map_groups(
            tiled.repartition(*TILE_KEY_COLUMNS),
            TILE_KEY_COLUMNS,
            schema,
            partial(screen_tiles, banding=banding),
        )
    )
    candidate_texts = (
        apply_bloom_filter(texts, candidates, ["digest"])
        .select("digest", text_bytes().alias("text"))
        .distinct()
    )
    candidates_with_text = candidates.join(candidate_texts, "digest").repartition(
        *TILE_KEY_COLUMNS
    )
    return map_groups(
        candidates_with_text,
        TILE_KEY_COLUMNS,
        "id long, rec_id long",
        partial(link_tiles, banding=banding),
    )


def _replicate_to_tiles(
    df: DataFrame,
    asking: tuple[Column, Column],
    offered: tuple[Column, Column],
    tile_rows: int,
) -> DataFrame:
    """Hash-partition both sides of each bucket, and replicate each row across all partitions of the opposite side."""
    (is_query, query_weight), (is_reference, reference_weight) = asking, offered
    n_query_parts = F.ceil(query_weight / tile_rows)
    n_reference_parts = F.ceil(reference_weight / tile_rows)
    row_query_part, row_reference_part = (
        F.pmod(F.xxhash64("id"), n_parts)
        for n_parts in (n_query_parts, n_reference_parts)
    )

    def build_tile_keys(
        condition: Column,
        n_parts: Column,
        query_part: Column | None,
        reference_part: Column | None,
    ) -> Column:
        def build_tile_key(part: Column) -> Column:
            fixed_parts = {"asking_part": query_part, "offered_part": reference_part}
            return F.struct(
                *[
                    (part if fixed_part is None else fixed_part).alias(name)
                    for name, fixed_part in fixed_parts.items()
                ]
            )

        return F.when(
            condition, F.transform(F.sequence(F.lit(0), n_parts - 1), build_tile_key)
        ).otherwise(F.array())

    tile_keys = F.array_union(
        build_tile_keys(is_query, n_reference_parts, row_query_part, None),
        build_tile_keys(is_reference, n_query_parts, None, row_reference_part),
    )
    return df.select("*", F.inline(tile_keys)).select(
        *TILE_KEY_COLUMNS,
        "band",
        "fingerprint",
        "digest",
        "group_id",
        (is_query & (F.col("asking_part") == row_query_part)).alias("asks"),
        (is_reference & (F.col("offered_part") == row_reference_part)).alias("offered"),
    )
