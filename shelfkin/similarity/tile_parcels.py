"""Serialize tile members into per-shard payloads for the shuffle, and decode them into kernel inputs."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfkin.similarity import packing, parcels, sweeps
from shelfkin.similarity.kernels import flatten, concat_ranges, rebatch_by_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SweepFn = Callable[..., Iterator[pa.Table]]


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode rows of `(shard, tile, id, norm, floor, features, weights)` as per-shard payloads.

    Rows are sorted by tile so that repeated features end up close together.
    """
    for table in parcels.buffer_batches(batches):
        shards, tiles, ids, norms, thresholds = (
            table[key].to_numpy() for key in ("shard", "tile", "id", "norm", "floor")
        )
        (lengths, features), values = (
            flatten(table["features"]),
            flatten(table["weights"])[1].to_numpy(),
        )
        starts = lengths.cumsum() - lengths
        features = features.to_numpy()
        for shard, rows in parcels.group_indices_by_key(shards):
            rows = rows[np.lexsort((ids[rows], tiles[rows]))]
            entry_indices = concat_ranges(starts[rows], lengths[rows])
            tile_deltas = np.diff(tiles[rows], prepend=0)
            row_columns = (
                tile_deltas,
                ids[rows],
                norms[rows].view(np.int64),
                thresholds[rows],
                lengths[rows],
            )
            yield parcels.encode_payload(
                shard,
                *row_columns,
                features[entry_indices],
                *parcels.dictionary_encode(values[entry_indices])
            )


def score(
    batches: Iterator[pa.RecordBatch],
    sweep: SweepFn,
    scale: float,
    rare: int,
    pack: int,
) -> Iterator[pa.RecordBatch]:
    """Run `sweep` on each tile and yield packed vote lists. The input payloads must be sorted by shard."""
    for members, ids, _ in _iter_tile_packs(batches, scale, rare, pack):
        for neighbours in sweep(members):
            lengths, local_ids = flatten(neighbours["rec_ids"])
            id_columns = {
                "id": ids[neighbours["id"].to_numpy()],
                "rec_ids": _to_list_array(lengths, ids[local_ids.to_numpy()]),
            }
            yield from packing.pack(
                pa.table(id_columns | {"scores": neighbours["scores"]})
            ).to_batches()


def prove(
    batches: Iterator[pa.RecordBatch],
    sweep: SweepFn,
    k: int,
    scale: float,
    rare: int,
    pack: int,
) -> Iterator[pa.RecordBatch]:
    """Like `score`, but yield `(id, tile, proven)`: a lower bound on each member's k-th best score, or 0 if unknown."""
    for members, ids, tiles in _iter_tile_packs(batches, scale, rare, pack):
        lower_bounds = np.zeros(len(ids))
        for neighbours in sweep(members):
            kth_scores = sweeps.proven_floors(neighbours, k)
            lower_bounds[kth_scores["id"].to_numpy()] = kth_scores["proven"].to_numpy()
        yield pa.record_batch(
            {"id": ids, "tile": tiles.astype(np.int32), "proven": lower_bounds}
        )


def _iter_tile_packs(
    batches: Iterator[pa.RecordBatch], scale: float, rare: int, pack: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each tile's members with sequential local ids, along with their original ids and tile ids.

    Any `(id, floor)` rows in the input raise the thresholds of those members. Thresholds are shuffled as integers,
    multiplied by `scale`. Tiles with up to `rare` members are combined into packs of about `pack` members.
    """
    for shard in rebatch_by_key(batches, "shard"):
        members = pa.concat_tables(
            _members(*columns) for columns in parcels.decode_payloads(shard)
        )
        _, tile_codes, tile_sizes = np.unique(
            members["tile"].to_numpy(), return_inverse=True, return_counts=True
        )
        order = np.lexsort(
            (members["id"].to_numpy(), tile_codes, tile_sizes[tile_codes] > rare)
        )
        members = members.take(order)
        tile_codes = tile_codes[order]
        ids = members["id"].to_numpy()
        tile_ids = members["tile"].to_numpy()
        scaled_thresholds = members["units"]
        if "floor" in shard.column_names:
            scaled_thresholds = pc.max_element_wise(
                scaled_thresholds,
                shard["floor"].take(pc.index_in(members["id"], shard["id"])),
            )
        members = _isolate_tile_features(members, tile_codes).append_column(
            "floor", pa.array(scaled_thresholds.to_numpy() / scale)
        )
        starts = np.flatnonzero(np.diff(tile_codes, prepend=-1))
        starts = starts[
            (tile_sizes[tile_codes[starts]] > rare)
            | (np.diff(starts // pack, prepend=-1) > 0)
        ]
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            reindexed = members.slice(start, end - start).append_column(
                "id", pa.array(np.arange(end - start))
            )
            yield reindexed, ids[start:end], tile_ids[start:end]


def _isolate_tile_features(members: pa.Table, tile_codes: np.ndarray) -> pa.Table:
    """Remap features to a disjoint id range per tile, so that vectors from different tiles never match."""
    lengths, features = flatten(members["features"])
    encoded = features.dictionary_encode()
    all_true = np.ones(len(tile_codes), bool)
    tile_features = (
        np.repeat(tile_codes * len(encoded.dictionary), lengths)
        + encoded.indices.to_numpy()
    )
    vectors = {
        "features": _to_list_array(lengths, tile_features),
        "weights": members["weights"],
    }
    return pa.table(vectors | {"asks": all_true, "offered": all_true})


def _members(*columns: np.ndarray) -> pa.Table:
    tile_deltas, ids, norms, thresholds, lengths, features, dictionary, codes = columns
    weights = parcels.dictionary_decode(dictionary, codes) / np.repeat(
        norms.view(np.float64), lengths
    )
    arrays = {
        "features": _to_list_array(lengths, features),
        "weights": _to_list_array(lengths, weights),
    }
    return pa.table(
        {"tile": tile_deltas.cumsum(), "id": ids, "units": thresholds} | arrays
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
