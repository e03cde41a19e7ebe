"""Executor-side processing of *tiles*: blocks of query and reference rows from one LSH bucket, compared as matrices."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa

from shelfkin.llm.batches import find_group_bounds
from shelfkin.llm.forest import find_roots, union_pairs
from shelfkin.llm.minhash import MINHASH_DTYPE, MinHasher

TILE_KEY_COLUMNS = ["bucket", "asking_part", "offered_part"]
# The prefilter accepts match counts up to this many standard deviations below the count expected at the threshold.
PREFILTER_STD_DEVS = 4.5
CELLS_PER_CHUNK = 1 << 13
SHINGLES_PER_MATMUL = 1 << 12


@dataclass(frozen=True)
class LshSettings:
    """MinHash LSH banding and tiling parameters.

    With the defaults, the probability that a pair shares no band is 5e-5 at the threshold and 2e-10 at similarity 0.9.
    Each side of a tile holds about `tile_rows` texts of up to `row_bytes` bytes, or fewer if the texts are longer.
    """

    hasher: MinHasher = MinHasher()
    threshold: float = 0.8
    band_values: int = 5
    tile_rows: int = 2048
    row_bytes: int = 4096

    @property
    def n_bands(self) -> int:
        return self.hasher.n_permutations // self.band_values

    @property
    def min_agreement(self) -> float:
        expected_matches = self.hasher.n_permutations * self.threshold
        return expected_matches - PREFILTER_STD_DEVS * sqrt(
            expected_matches * (1 - self.threshold)
        )


def screen_tiles(table: pa.Table, banding: LshSettings) -> Iterator[pa.RecordBatch]:
    """Keep rows whose fingerprint is similar to that of an opposite-side row from a different group.

    Each pair is considered only in its first matching band.
    """
    bands = table["band"].to_numpy()
    group_ids = table["group_id"].to_numpy()
    fingerprints = np.frombuffer(
        b"".join(table["fingerprint"].to_pylist()), MINHASH_DTYPE
    ).reshape(len(group_ids), -1)
    is_candidate = np.zeros(len(group_ids), bool)
    for query_rows, reference_rows in _iter_tiles(table):
        chunk_size = CELLS_PER_CHUNK // len(reference_rows) + 1
        band = bands[query_rows[0]]
        for start in range(0, len(query_rows), chunk_size):
            chunk = query_rows[start : start + chunk_size]
            matches = fingerprints[chunk, None] == fingerprints[reference_rows]
            passes_prefilter = (
                matches.sum(axis=2, dtype=np.uint16) >= banding.min_agreement
            )
            rows, columns = np.nonzero(
                passes_prefilter & (group_ids[chunk, None] != group_ids[reference_rows])
            )
            earlier_band_matches = matches[
                rows, columns, : band * banding.band_values
            ].reshape(len(rows), band, banding.band_values)
            is_first_match = ~earlier_band_matches.all(axis=2).any(axis=1)
            is_candidate[chunk[rows[is_first_match]]] = is_candidate[
                reference_rows[columns[is_first_match]]
            ] = True
    yield from table.drop_columns(["band", "fingerprint"]).filter(
        is_candidate
    ).to_batches()


def link_tiles(table: pa.Table, banding: LshSettings) -> Iterator[pa.RecordBatch]:
    """Merge groups whose texts meet the similarity threshold, and link each to the smallest id in its component."""
    group_ids, group_indices = np.unique(
        table["group_id"].to_numpy(), return_inverse=True
    )
    parents = np.arange(len(group_ids))
    texts = table["text"]
    for query_rows, reference_rows in _iter_tiles(table):
        members = np.union1d(query_rows, reference_rows)
        shingle_sets = [
            banding.hasher.shingle_set(texts[row].as_py()) for row in members
        ]
        similarities = pairwise_jaccard(
            shingle_sets,
            members.searchsorted(query_rows),
            members.searchsorted(reference_rows),
        )
        rows, columns = np.nonzero(similarities >= banding.threshold)
        union_pairs(
            parents,
            group_indices[query_rows[rows]],
            group_indices[reference_rows[columns]],
        )
    roots = group_ids[find_roots(parents, np.arange(len(group_ids)))]
    yield pa.record_batch(
        {"id": group_ids[group_ids != roots], "rec_id": roots[group_ids != roots]}
    )


def pairwise_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity matrix of the sets indexed by `left` and `right`. Two empty sets score 1."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(sets)), sizes)[order],
    )
    # Only shingles that occur in more than one set become columns of the incidence matrix.
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = equals_previous[1:] | equals_previous[:-1]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]

    intersection_sizes = np.zeros((len(left), len(right)))
    starts = columns.searchsorted(
        np.arange(0, columns.max(initial=-1) + 1, SHINGLES_PER_MATMUL)
    )
    for start, end in pairwise([*starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    return np.divide(
        intersection_sizes,
        union_sizes,
        out=np.ones_like(intersection_sizes),
        where=union_sizes > 0,
    )


def _iter_tiles(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and reference row indices of each tile, skipping tiles where either side is empty."""
    is_query = table["asks"].to_numpy()
    is_reference = table["offered"].to_numpy()
    for start, end in pairwise(find_group_bounds(table, TILE_KEY_COLUMNS)):
        query_rows = start + is_query[start:end].nonzero()[0]
        reference_rows = start + is_reference[start:end].nonzero()[0]
        if len(query_rows) and len(reference_rows):
            yield query_rows, reference_rows
