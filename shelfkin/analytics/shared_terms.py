"""NumPy kernel that runs inside a task and compares query books with a size-bounded block of term vectors."""

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfkin.similarity.kernels import flatten, concat_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_BATCH = 1 << 15


def explain_blocks(
    batches: Iterator[pa.RecordBatch], terms_per_piece: int, scale: float, offset: float
) -> Iterator[pa.RecordBatch]:
    """Yield explanations from rows sorted by the `turn` key.

    An even key marks a block's term vectors; the next odd key marks the query books with neighbors in that block.
    """
    block, block_key = None, None
    for sort_key, group in groupby(
        _split_batches_by_turn(batches), lambda batch: batch["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            block = _TermVectorBlock(pa.Table.from_batches(group))
            block_key = sort_key
        elif block_key == sort_key - 1:
            for batch in group:
                for row_slice in _pieces(
                    batch["rec_ids"].value_lengths().to_numpy(), PAIRS_PER_BATCH
                ):
                    yield from block.explain(
                        pa.table(batch[row_slice]), terms_per_piece, scale, offset
                    )


class _TermVectorBlock:
    """A block of term vectors sorted by id, each with its terms in tie-break order."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        self.lengths, features = flatten(vectors["features"])
        self.starts = self.lengths.cumsum() - self.lengths
        self.features, self.codes = np.unique(features.to_numpy(), return_inverse=True)
        self.weights = flatten(vectors["weights"])[1].to_numpy()
        self.terms = flatten(vectors["terms"])[1]

    def explain(
        self, queries: pa.Table, terms_per_piece: int, scale: float, offset: float
    ) -> Iterator[pa.RecordBatch]:
        query_keys, query_weights = self._keyed_weights(queries)
        list_lengths, rec_ids = flatten(queries["rec_ids"])
        rec_rows, is_found = _search_sorted(self.ids, rec_ids.to_numpy())
        query_rows = np.repeat(np.arange(len(list_lengths)), list_lengths)[is_found]
        rec_rows = rec_rows[is_found]
        ids = queries["id"].to_numpy()
        scores = flatten(queries["scores"])[1].to_numpy()[is_found]
        for chunk in (
            _pieces(self.lengths[rec_rows], terms_per_piece) if len(query_keys) else ()
        ):
            lengths = self.lengths[rec_rows[chunk]]
            pair_idx = np.repeat(np.arange(chunk.start, chunk.stop), lengths)
            rec_term_idx = concat_ranges(self.starts[rec_rows[chunk]], lengths)
            query_term_idx, is_shared = _search_sorted(
                query_keys,
                query_rows[pair_idx] * len(self.features) + self.codes[rec_term_idx],
            )
            rec_term_idx = rec_term_idx[is_shared]
            query_term_idx = query_term_idx[is_shared]
            pair_idx, pair_starts, n_shared = np.unique(
                pair_idx[is_shared], return_index=True, return_counts=True
            )
            scaled_contribs = np.floor(
                query_weights[query_term_idx] * self.weights[rec_term_idx] * scale
                + offset
            ).astype(np.int64)
            # Pack contribution and index into one integer, so the max picks the top contribution, lowest index on ties.
            top_idx = (
                -np.maximum.reduceat(
                    (scaled_contribs << 32) - np.arange(len(scaled_contribs)),
                    pair_starts,
                )
                & 0xFFFFFFFF
            )
            pair_cols = {
                "id": ids[query_rows[pair_idx]],
                "rec_id": self.ids[rec_rows[pair_idx]],
                "score": scores[pair_idx],
            }
            explanation_cols = {
                "n_shared": n_shared,
                "top_term": self.terms.take(rec_term_idx[top_idx]),
                "top_part": scaled_contribs[top_idx] / scale,
            }
            yield pa.record_batch(pair_cols | explanation_cols)

    def _keyed_weights(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted composite (row, term) keys and their weights for the query terms that occur in this block."""
        lengths, features = flatten(queries["features"])
        codes, is_found = _search_sorted(self.features, features.to_numpy())
        keys = (
            np.repeat(np.arange(len(lengths)), lengths) * len(self.features) + codes
        )[is_found]
        order = keys.argsort()
        return keys[order], flatten(queries["weights"])[1].to_numpy()[is_found][order]


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = sorted_values.searchsorted(targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets


def _get_run_slices(values: np.ndarray) -> list[slice]:
    bounds = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:]) if start < end]


def _pieces(sizes: np.ndarray, chunk_size: int) -> list[slice]:
    return _get_run_slices(sizes.cumsum() // chunk_size)


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _get_run_slices(batch["turn"].to_numpy())
    )
