"""NumPy/Arrow kernels that run inside Spark tasks, each on a bounded slice of shuffled data.

They aggregate candidate pairs and select the top k without materializing the pairs as Spark rows.
Scores are compared after quantization, `floor(score * scale + offset)`, which matches `Rounding`.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_STRIP = 1 << 17
# A feature that contributes to more than this fraction of a tile's cells is cheaper in a dense matrix product.
DENSE_FEATURE_FRACTION = 1 / 64


def score_tile(
    tile: pa.Table, k: int | None, skip_self: bool, scale: float, offset: float
) -> pa.Table:
    """Return the top `k` candidates (all if `k` is None) that meet each query vector's score threshold, `floor`.

    The optional `barred` column lists the ids to exclude from a query's results.
    """
    tile = tile.sort_by("id")
    ids, is_query, is_candidate = (
        tile[name].to_numpy() for name in ("id", "asks", "offered")
    )
    query_ids = ids[is_query]
    candidate_ids = ids[is_candidate]
    thresholds = np.maximum(
        np.ceil(tile["floor"].to_numpy()[is_query] * scale - 1e-6), 1
    ).astype(np.int64)
    has_self_match = np.isin(query_ids, candidate_ids) & skip_self
    lengths = np.zeros(len(query_ids), np.int64)
    selected_keys = [np.empty(0, np.int64)]
    excluded_rows, excluded_columns = _locate_excluded_pairs(
        tile, is_query, candidate_ids
    )
    for rows, products in strips(tile, is_query, is_candidate):
        excluded = slice(*excluded_rows.searchsorted([rows.start, rows.stop]))
        products[excluded_rows[excluded] - rows.start, excluded_columns[excluded]] = 0
        self_rows = np.flatnonzero(has_self_match[rows])
        products[
            self_rows, np.searchsorted(candidate_ids, query_ids[rows][self_rows])
        ] = 0
        np.maximum(products, 0, out=products)
        products *= scale
        products += offset
        # Candidates are sorted by id, so a single integer sort key orders by score and then by id.
        keys = products.astype(np.int64)
        keys <<= 32
        keys -= np.arange(len(candidate_ids))
        if k is not None and len(candidate_ids) > k:
            keys.partition(len(candidate_ids) - k, axis=1)
            keys = keys[:, len(candidate_ids) - k :]
        keys.sort(axis=1)
        meets_threshold = keys > (thresholds[rows, None] - 1) << 32
        lengths[rows] = meets_threshold.sum(axis=1)
        selected_keys.append(keys[meets_threshold])
    keys = np.concatenate(selected_keys)
    columns = -keys & 0xFFFFFFFF
    has_matches = lengths > 0
    return build_list_table(
        query_ids[has_matches],
        lengths[has_matches],
        rec_ids=candidate_ids[columns],
        scores=((keys + columns) >> 32) / scale,
    )


def link_tile(tile: pa.Table, scale: float, offset: float) -> pa.Table:
    """Link each vector in a tile to the lowest id in its connected component.

    The edges are the pairs that meet the score threshold.
    """
    pairs = score_tile(tile, None, True, scale, offset)
    lengths, neighbour_ids = flatten(pairs["rec_ids"])
    ids = np.unique(tile["id"].to_numpy())
    left = np.repeat(np.searchsorted(ids, pairs["id"].to_numpy()), lengths)
    right = np.searchsorted(ids, neighbour_ids.to_numpy())
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    non_roots = np.flatnonzero(root != np.arange(len(ids)))
    return build_list_table(
        ids[non_roots],
        np.ones_like(non_roots),
        rec_ids=ids[root[non_roots]],
        scores=np.ones(len(non_roots)),
    )


def rank_ballots(
    batches: Iterator[pa.RecordBatch],
    k: int,
    add: bool,
    min_votes: int | None,
    skip_self: bool,
    scale: float,
    offset: float,
) -> Iterator[pa.RecordBatch]:
    """Aggregate vote lists sorted by query id, and return the top `k` candidates per query."""
    for vote_lists in rebatch_by_key(batches, "id"):
        votes = _group_votes_by_pair(vote_lists)
        n_votes = np.diff(votes.starts, append=len(votes.scores))
        quantized = np.floor(
            (np.add if add else np.maximum).reduceat(votes.scores, votes.starts) * scale
            + offset
        )
        is_eligible = (quantized > -np.inf) & (n_votes >= (min_votes or 0))
        if skip_self:
            is_eligible &= votes.rec_ids != votes.owner_ids[votes.owners]
        eligible = np.flatnonzero(is_eligible)
        top_k = eligible[_top_k_indices(votes.owners[eligible], quantized[eligible], k)]

        columns = {"rec_ids": votes.rec_ids[top_k], "scores": quantized[top_k] / scale}
        if min_votes is not None:
            columns["n_votes"] = n_votes[top_k]
        if "source" in vote_lists.column_names:
            vote_indices = concat_ranges(votes.starts[top_k], n_votes[top_k])
            sources = _repeat_per_vote(vote_lists, "source")[votes.places[vote_indices]]
            columns["sources"] = _top_source_per_group(
                sources, votes.scores[vote_indices], n_votes[top_k]
            )
        lengths = np.bincount(votes.owners[top_k], minlength=len(votes.owner_ids))
        yield from build_list_table(votes.owner_ids, lengths, **columns).to_batches()


def contenders(
    batches: Iterator[pa.RecordBatch],
    slack_of: Callable[[np.ndarray], np.ndarray],
    k: int,
    min_votes: int,
    unit: float,
) -> Iterator[pa.RecordBatch]:
    """Sum vote lists sorted by query id into partial scores, and prune candidates that cannot make the top `k`.

    A pair's score may still change by the product of its two residual norm bounds (`slack_of`). Keeps the unrounded
    totals that could rank in the top `k` after rounding to `unit`, as well as all non-positive totals.
    """
    for vote_lists in rebatch_by_key(batches, "id"):
        votes = _group_votes_by_pair(vote_lists)
        n_votes = np.diff(votes.starts, append=len(votes.scores))
        totals = np.add.reduceat(votes.scores, votes.starts)
        margins = (
            slack_of(votes.owner_ids)[votes.owners] * slack_of(votes.rec_ids) + unit
        )
        is_not_self = votes.rec_ids != votes.owner_ids[votes.owners]
        lower_bounds = np.floor((totals - margins) / unit)
        eligible = np.flatnonzero(is_not_self & (n_votes >= min_votes))
        top_k = eligible[
            _top_k_indices(votes.owners[eligible], lower_bounds[eligible], k)
        ]
        top_k_counts = np.bincount(votes.owners[top_k], minlength=len(votes.owner_ids))
        thresholds = np.full(len(top_k_counts), -np.inf)
        is_full = top_k_counts >= max(k, 1)
        thresholds[is_full] = (
            lower_bounds[top_k[top_k_counts.cumsum()[is_full] - 1]] * unit
        )
        keep_mask = is_not_self & (
            (totals + margins >= thresholds[votes.owners]) | (totals <= 0)
        )
        columns = {
            "rec_ids": votes.rec_ids[keep_mask],
            "scores": totals[keep_mask],
            "n_votes": n_votes[keep_mask],
        }
        lengths = np.bincount(votes.owners[keep_mask], minlength=len(top_k_counts))
        yield from build_list_table(votes.owner_ids, lengths, **columns).to_batches()


class _SparseEntries(NamedTuple):
    """The non-zero entries of a small sparse matrix, in coordinate (COO) format."""

    vectors: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class _SortedVotes(NamedTuple):
    """Votes sorted by query and candidate, so that each pair's votes are contiguous.

    Per vote: `scores` and `places` (its index in the flattened input). Per pair: `starts` (the offset of
    its first vote), `owners` (its query, as an index into `owner_ids`) and `rec_ids` (its candidate).
    """

    scores: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    rec_ids: np.ndarray
    owner_ids: np.ndarray


def _locate_excluded_pairs(
    tile: pa.Table, is_query: np.ndarray, candidate_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and candidate index of each excluded pair, sorted by query index."""
    if "barred" not in tile.column_names:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lengths, excluded_ids = flatten(tile["barred"])
    mask = np.repeat(is_query, lengths) & np.isin(
        excluded_ids.to_numpy(), candidate_ids
    )
    return np.repeat(is_query.cumsum() - 1, lengths)[mask], candidate_ids.searchsorted(
        excluded_ids.to_numpy()[mask]
    )


def strips(
    tile: pa.Table, is_query: np.ndarray, is_candidate: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the dot products of queries and candidates, one cache-sized block of query rows at a time.

    The tile's few frequent features use a dense matrix product. Each remaining query entry
    is multiplied only with the candidates that contain its feature.
    """
    lengths, features = flatten(tile["features"])
    encoded = features.dictionary_encode()
    codes = encoded.indices.to_numpy()
    weights = flatten(tile["weights"])[1].to_numpy()

    def select_entries(row_mask: np.ndarray) -> _SparseEntries:
        entry_mask = np.repeat(row_mask, lengths)
        return _SparseEntries(
            np.repeat(np.arange(row_mask.sum()), lengths[row_mask]),
            codes[entry_mask],
            weights[entry_mask],
        )

    left = select_entries(is_query)
    right = select_entries(is_candidate)
    n_queries = int(is_query.sum())
    n_candidates = int(is_candidate.sum())
    posting_counts = np.bincount(right.features, minlength=len(encoded.dictionary))
    pair_counts = (
        np.bincount(left.features, minlength=len(posting_counts)) * posting_counts
    )
    is_dense = pair_counts > DENSE_FEATURE_FRACTION * n_queries * n_candidates
    is_sparse = (pair_counts > 0) & ~is_dense
    left_matrix = _to_dense_matrix(left, is_dense, n_queries)
    right_matrix = _to_dense_matrix(right, is_dense, n_candidates)
    left = _take_entries(left, is_sparse[left.features])
    right = _take_entries(right, is_sparse[right.features])
    right = _take_entries(right, _stable_argsort(right.features))
    posting_starts = np.cumsum(posting_counts * is_sparse) - posting_counts

    step = max(CELLS_PER_STRIP // max(n_candidates, 1), 1)
    for start in range(0, n_queries, step):
        products = left_matrix[start : start + step] @ right_matrix.T
        block = _take_entries(
            left, slice(*np.searchsorted(left.vectors, [start, start + step]))
        )
        fan_out = posting_counts[block.features]
        matches = concat_ranges(posting_starts[block.features], fan_out)
        cells = (
            np.repeat((block.vectors - start) * n_candidates, fan_out)
            + right.vectors[matches]
        )
        np.add.at(
            products.reshape(-1),
            cells,
            np.repeat(block.weights, fan_out) * right.weights[matches],
        )
        yield slice(start, start + step), products


def _take_entries(
    entries: _SparseEntries, indexer: np.ndarray | slice
) -> _SparseEntries:
    return _SparseEntries(*(column[indexer] for column in entries))


def _to_dense_matrix(
    entries: _SparseEntries, is_dense: np.ndarray, n_vectors: int
) -> np.ndarray:
    """Return the vectors as a matrix with one column per dense feature."""
    vectors, features, weights = _take_entries(entries, is_dense[entries.features])
    matrix = np.zeros((n_vectors, is_dense.sum()))
    matrix[vectors, (np.cumsum(is_dense) - 1)[features]] = weights
    return matrix


def _group_votes_by_pair(vote_lists: pa.Table) -> _SortedVotes:
    ids = vote_lists["id"].to_numpy()
    lengths, rec_ids = flatten(vote_lists["rec_ids"])
    scores = flatten(vote_lists["scores"])[1].to_numpy()
    if "factor" in vote_lists.column_names:
        scores = scores * _repeat_per_vote(vote_lists, "factor")
    # Composite pair key: the query index in the high bits and the candidate index in the low bits.
    is_query_start, (candidates, codes) = _run_start_mask(ids), _factorize_sorted(
        rec_ids
    )
    bits = len(candidates).bit_length()
    keys = np.repeat((np.cumsum(is_query_start) - 1) << bits, lengths) | codes
    order = _stable_argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(_run_start_mask(keys))
    pair_keys = keys[starts]
    return _SortedVotes(
        scores[order],
        order,
        starts,
        pair_keys >> bits,
        candidates[pair_keys & ((1 << bits) - 1)],
        ids[is_query_start],
    )


def _repeat_per_vote(vote_lists: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        vote_lists[column].to_numpy(),
        pc.list_value_length(vote_lists["rec_ids"]).to_numpy(),
    )


def _top_source_per_group(
    sources: np.ndarray, scores: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring source in each contiguous group of the given sizes. Ties go to the lowest source."""
    order = np.lexsort((sources, -scores, np.repeat(np.arange(len(sizes)), sizes)))
    return sources[order[np.cumsum(sizes) - sizes]]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` so that all rows with the same key end up in the same table."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _top_k_indices(groups: np.ndarray, quantized: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest quantized scores per group, breaking ties by input order."""
    max_score = quantized.max(initial=0)
    span = max_score - quantized.min(initial=0) + 1
    if span < 2.0**40:
        order = _stable_argsort(
            groups * int(span) + (max_score - quantized).astype(np.int64)
        )
    else:
        order = np.lexsort((-quantized, groups))
    sizes = np.bincount(groups)
    return order[concat_ranges(np.cumsum(sizes) - sizes, np.minimum(sizes, k))]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Much faster when the key and index fit in one int64."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys.astype(np.int64) << bits) | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def _factorize_sorted(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def flatten(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    lists = column.combine_chunks()
    return np.diff(lists.offsets.to_numpy()), lists.flatten()


def build_list_table(
    ids: np.ndarray, lengths: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    return pa.table(
        {"id": ids}
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
    )
