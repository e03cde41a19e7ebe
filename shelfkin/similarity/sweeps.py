"""Top-k search within a large tile, with norm-based pruning to skip most pairs.

A dot product is at most the product of the two norms. Candidates are therefore scanned in descending norm order. Each
block raises the queries' score thresholds, and a query stops once no remaining candidate can reach its threshold.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfkin.similarity.kernels import (
    flatten,
    build_list_table,
    concat_ranges,
    score_tile,
    strips,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERIES_PER_BATCH = 1 << 12
MAX_BLOCK_SIZE = 1 << 12
# Odd constant with evenly distributed bits, used for hash mixing.
HASH_MULTIPLIER = -0x61C8864680B583EB


def sweep(
    tile: pa.Table,
    k: int,
    skip_self: bool,
    scale: float,
    offset: float,
    block: int,
    depth: int | None = None,
) -> Iterator[pa.Table]:
    """Yield the result of `score_tile` in one or more batches. The first block has `block` candidates.

    If `depth` is set, only about that many candidates are scanned, which is enough to establish score lower bounds.
    """
    n_queries, n_candidates = (
        tile[name].to_numpy().sum() for name in ("asks", "offered")
    )
    if n_candidates <= block and n_queries <= QUERIES_PER_BATCH:
        yield score_tile(tile, k, skip_self, scale, offset)
        return
    tile = tile.sort_by("id").combine_chunks()
    ids, asks, offered = (tile[name].to_numpy() for name in ("id", "asks", "offered"))
    vectors = tile.select(["features", "weights"])
    norms = _shared_feature_norms(tile, asks, offered)
    min_scores = np.maximum(np.ceil(tile["floor"].to_numpy() * scale - 1e-6), 1).astype(
        np.int64
    )
    candidates = _limit_duplicate_vectors(vectors, np.flatnonzero(offered), k + 1)
    blocks = list(
        _iter_growing_blocks(
            candidates[np.argsort(-norms[candidates], kind="stable")][:depth], block
        )
    )
    for queries in np.split(
        np.flatnonzero(asks), range(QUERIES_PER_BATCH, n_queries, QUERIES_PER_BATCH)
    ):
        # One integer key sorts by score, then id. Each list is initialized with the highest key below its threshold.
        sentinels = (min_scores[queries, None] - 1) << 32
        top_keys = np.repeat(sentinels, k, axis=1)
        thresholds = min_scores[queries]
        for block_rows in blocks:
            active = np.flatnonzero(
                norms[queries] * norms[block_rows].max() * scale + 1 >= thresholds
            )
            if not len(active):
                break
            is_query = np.arange(len(active) + len(block_rows)) < len(active)
            for strip, products in strips(
                vectors.take(np.append(queries[active], block_rows)),
                is_query,
                ~is_query,
            ):
                can_improve = (
                    products.max(axis=1) * scale + 1 >= thresholds[active[strip]]
                )
                rows = active[strip][can_improve]
                keys = (
                    (products[can_improve] * scale + offset).astype(np.int64) << 32
                ) - block_rows
                if skip_self:
                    keys[ids[queries[rows], None] == ids[block_rows]] = 0
                top_keys[rows] = np.partition(
                    np.hstack([keys, top_keys[rows]]), len(block_rows), axis=1
                )[:, len(block_rows) :]
                thresholds[rows] = np.maximum(
                    thresholds[rows], -(-top_keys[rows, 0] >> 32)
                )
        top_keys.sort(axis=1)
        is_valid = top_keys > sentinels
        keys = -top_keys[is_valid]
        has_matches = is_valid.any(axis=1)
        entries = {"rec_ids": ids[keys & 0xFFFFFFFF], "scores": -(keys >> 32) / scale}
        yield build_list_table(
            ids[queries[has_matches]], is_valid.sum(axis=1)[has_matches], **entries
        )


def proven_floors(lists: pa.Table, k: int) -> pa.Table:
    """Return `(id, proven)` with the lowest score of each list in a tile that has `k` entries."""
    lengths, scores = flatten(lists["scores"])
    is_full = lengths == k
    starts = lengths.cumsum() - lengths
    return pa.table(
        {
            "id": lists["id"].to_numpy()[is_full],
            "proven": scores.to_numpy()[starts[is_full]],
        }
    )


def _iter_growing_blocks(candidates: np.ndarray, size: int) -> Iterator[np.ndarray]:
    while len(candidates):
        yield np.sort(candidates[:size])
        candidates = candidates[size:]
        size = min(2 * size, MAX_BLOCK_SIZE)


def _shared_feature_norms(
    tile: pa.Table, asks: np.ndarray, offered: np.ndarray
) -> np.ndarray:
    """Return each vector's L2 norm over the features that occur in both a query and a candidate."""
    (lengths, features), weights = (
        flatten(tile["features"]),
        flatten(tile["weights"])[1].to_numpy(),
    )
    codes = features.dictionary_encode().indices.to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    is_shared = (np.bincount(codes, asks[rows]) > 0) & (
        np.bincount(codes, offered[rows]) > 0
    )
    return np.sqrt(
        np.bincount(rows, np.square(weights) * is_shared[codes], len(lengths))
    )


def _limit_duplicate_vectors(
    vectors: pa.Table, rows: np.ndarray, max_copies: int
) -> np.ndarray:
    """Keep the first `max_copies` of each distinct vector in ascending `rows`. Later duplicates lose every tie."""
    (lengths, features), weights = (
        flatten(vectors["features"]),
        flatten(vectors["weights"])[1].to_numpy(),
    )
    features = features.to_numpy()
    starts = lengths.cumsum() - lengths
    entry_hashes = (
        weights.view(np.int64) ^ features.astype(np.int64) * HASH_MULTIPLIER
    ) * HASH_MULTIPLIER
    prefix_sums = np.append(0, (entry_hashes ^ entry_hashes >> 29).cumsum())
    hashes = prefix_sums[starts + lengths] - prefix_sums[starts]
    rows = rows[hashes[rows].argsort(kind="stable")]
    # Sorting by hash only makes duplicates adjacent; compare each with the previous row to rule out collisions.
    matches = (
        np.flatnonzero((np.diff(hashes[rows]) == 0) & (np.diff(lengths[rows]) == 0)) + 1
    )
    current, previous = (
        concat_ranges(starts[rows[positions]], lengths[rows[matches]])
        for positions in (matches, matches - 1)
    )
    differs = (features[current] != features[previous]) | (
        weights[current] != weights[previous]
    )
    group_starts = np.arange(len(rows))
    group_starts[
        np.setdiff1d(matches, np.repeat(matches, lengths[rows[matches]])[differs])
    ] = 0
    return rows[np.arange(len(rows)) - np.maximum.accumulate(group_starts) < max_copies]
