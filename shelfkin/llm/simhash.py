"""Near-duplicate removal using SimHash fingerprints and a Gray-order index.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance `d` agree on at least one of
`d + 1` disjoint bit sets, so each fingerprint is assigned to one bucket per set. A bucket too large for one task is
split recursively on its remaining bits. Each task indexes its buckets in Gray order, searches the index, and emits at
most one edge per fingerprint and bucket. The edges from all tasks are then merged into connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import map_columns, map_groups
from shelfkin.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    row_hash,
    text_bytes,
    row_struct,
)
from shelfkin.llm.gray_index import GrayIndex
from shelfkin.llm.joins import bloom_left_join
from shelfkin.llm.words import hash_shingles
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity.groups import find_min_reachable_ids

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_ROWS = 1 << 20
_BUCKET_KEY_COLUMNS = ["mask", "bits"]


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed 64-bit integer. A bit is set if it is set in over half of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in hash_shingles(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, component_size)` for every row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest id in the
    component, or null if all its ids are null. Null text and text without words get fingerprint 0, which is matched
    like any other. Rows that share an id are assigned independently, based on their text. Empty input returns no rows.
    """
    members = _members(docs, shingle_words, max_distance, bucket_rows)
    return members.select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return exactly one unmodified row per component from `find_simhash_components`: the one with the smallest id.

    Ties on the id, such as duplicate rows, are broken by a hash of the text and then by a hash of all columns.
    """
    duplicates = _members(docs, shingle_words, max_distance, bucket_rows).filter(
        "component_size > 1"
    )
    is_canonical = (F.col("doc") == F.col("first.doc")) & (
        F.col("tag") == F.col("first.tag")
    )
    canonical_counts, metrics = materialize_with_metrics(
        duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
            F.count_if(is_canonical).alias("n_staying")
        ),
        most=F.max("n_staying"),
    )
    joined = bloom_left_join(
        docs.select(row_struct(), *document_key()), canonical_counts, DOC_KEY_COLUMNS
    ).fillna(1, "n_staying")
    deduplicated = joined.filter("n_staying = 1").select("row")
    if (metrics["most"] or 0) > 1:
        resolved_ties = (
            joined.filter("n_staying > 1")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.min_by("row", row_hash()).alias("row"))
        )
        deduplicated = deduplicated.union(resolved_ties.select("row"))
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Add `group_id`, the lowest reachable fingerprint, to a materialized table with one row per `fingerprint`."""
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "A bucket must hold at least 2 ** max_distance rows, and the distance cannot be negative."
        )
    bucketed = _assign_buckets(
        fingerprints.select("fingerprint"), max_distance, bucket_rows
    ).repartition(*_BUCKET_KEY_COLUMNS)
    edges = map_groups(
        bucketed,
        _BUCKET_KEY_COLUMNS,
        "id long, rec_id long",
        partial(_link_buckets, max_distance=max_distance),
    )
    grouped = fingerprints.join(
        find_min_reachable_ids(edges).toDF("fingerprint", "group_id"),
        "fingerprint",
        "left",
    )
    return grouped.withColumn("group_id", F.coalesce("group_id", "fingerprint"))


def _members(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    def compute_fingerprints(texts: list[bytes]) -> list[tuple]:
        return [(compute_simhash(text, shingle_words),) for text in texts]

    doc_fingerprints = materialize(
        map_columns(
            docs,
            ["doc_id", *document_key()],
            [text_bytes()],
            "fingerprint long",
            compute_fingerprints,
        )
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
        F.count("*").alias("n"),
    )
    grouped = materialize(
        group_fingerprints(
            materialize(distinct_fingerprints), max_distance, bucket_rows
        )
    )
    components = grouped.groupBy("group_id").agg(
        F.min("first").alias("first"), F.sum("n").alias("component_size")
    )
    labels = materialize(lookup(grouped.drop("first"), components, "group_id"))
    return lookup(doc_fingerprints, labels, "fingerprint", counted_in="n")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return `(fingerprint, mask, bits)` such that near-duplicates share a bucket and none exceeds `bucket_rows`."""
    pending, masks, assignments = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.coalesce(
            *[
                F.when(F.col("mask") == mask, F.lit(_refine_mask(mask, max_distance)))
                for mask in masks
            ]
        )
        bucketed = pending.select("fingerprint", F.explode(refined_masks).alias("mask"))
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_buckets, metrics = materialize_with_metrics(
            bucketed.groupBy(*_BUCKET_KEY_COLUMNS)
            .count()
            .filter(F.col("count") > bucket_rows),
            masks=F.collect_set("mask"),
        )
        if masks := metrics["masks"]:
            pending = materialize(
                lookup(
                    bucketed,
                    oversized_buckets,
                    _BUCKET_KEY_COLUMNS,
                    "semi",
                    counted_in="count",
                )
            )
            bucketed = lookup(
                bucketed,
                oversized_buckets,
                _BUCKET_KEY_COLUMNS,
                "anti",
                counted_in="count",
            )
        assignments.append(bucketed)
    return reduce(lambda acc, df: acc.unionByName(df), assignments)


def _refine_mask(mask: int, max_distance: int) -> np.ndarray:
    """Split the bits outside `mask` round-robin into `max_distance + 1` sets, and return each set ORed with `mask`."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    bit_sets = np.array(
        [
            sum(unmasked_bits[offset :: max_distance + 1])
            for offset in range(max_distance + 1)
        ],
        np.uint64,
    )
    return bit_sets.view(np.int64) | mask


def _link_buckets(table: pa.Table, max_distance: int) -> Iterator[pa.RecordBatch]:
    fingerprints, masks = (
        table[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    for mask in np.unique(masks).tolist():
        index = GrayIndex(fingerprints[masks == mask], mask)
        members = index.fingerprints.view(np.int64)
        roots = index.roots(max_distance).view(np.int64)
        yield pa.record_batch(
            {"id": members[members != roots], "rec_id": roots[members != roots]}
        )
