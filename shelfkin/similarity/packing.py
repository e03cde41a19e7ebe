"""Lossless list encoding that reduces shuffle size: one binary `packed` column replaces `rec_ids` and `scores`.

Integers are stored as zigzag varints, and rounded scores are delta-encoded. A ranked entry then
takes five or six bytes instead of sixteen. Scores must not be negative.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfkin.similarity.kernels import flatten

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_BATCH = 1 << 19
# Scores with more decimal places than this scale can represent are stored as their exact bit pattern.
SCORE_SCALE = 1e6

Batches = Iterator[pa.RecordBatch]


def pack(lists: pa.Table) -> pa.Table:
    (lengths, rec_ids), scores = (
        flatten(lists["rec_ids"]),
        flatten(lists["scores"])[1].to_numpy(),
    )
    if (scores < 0).any():
        raise ValueError("Negative scores cannot be packed.")
    quantized = np.rint(np.fmin(scores, SCORE_SCALE) * SCORE_SCALE)
    codes = np.where(
        quantized / SCORE_SCALE == scores,
        quantized.astype(np.int64),
        ~scores.view(np.int64),
    )
    list_offsets = np.append(0, lengths.cumsum())
    deltas = np.diff(codes, prepend=0)
    list_starts = list_offsets[:-1][lengths > 0]
    deltas[list_starts] = codes[list_starts]
    data, byte_offsets = _encode_varints(
        np.column_stack([rec_ids.to_numpy(), deltas]).ravel()
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[2 * list_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    return lists.drop_columns(["rec_ids", "scores"]).append_column("packed", packed)


def unpack(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Decode the output of `pack`. If there is a `vetoed` column, append its id to each list with a score of -inf."""
    packed = lists["packed"].cast(pa.large_binary())
    byte_offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset :][
        : len(packed) + 1
    ]
    numbers, starts = _decode_varints(
        np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ]
    )
    list_offsets = starts.searchsorted(byte_offsets - byte_offsets[0]) // 2
    prefix_sums = np.append(0, numbers[1::2].cumsum())
    codes = prefix_sums[1:] - np.repeat(
        prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
    )
    rec_ids = numbers[::2]
    scores = np.where(codes >= 0, codes / SCORE_SCALE, (~codes).view(np.float64))
    if "vetoed" in lists.column_names:
        rec_ids = np.insert(rec_ids, list_offsets[1:], lists["vetoed"].to_numpy())
        scores = np.insert(scores, list_offsets[1:], -np.inf)
        list_offsets = list_offsets + np.arange(len(list_offsets))
    for name, values in (("rec_ids", rec_ids), ("scores", scores)):
        lists = lists.append_column(
            name, pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)
        )
    return lists.drop_columns(["packed"])


def pack_batches(batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        yield from pack(pa.table(batch)).to_batches()


def on_unpacked(kernel: Callable[[Batches], Batches], batches: Batches) -> Batches:
    """Unpack the batches and apply `kernel` to them."""
    return kernel(map(unpack, _split_batches(batches)))


def _split_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        step = max(len(batch) * BYTES_PER_BATCH // batch.nbytes, 1)
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as zigzag varints (sign in the lowest bit). Return the bytes and the boundary offsets."""
    remaining = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    widths = np.ones(len(numbers), np.int8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    offsets = np.append(0, widths.cumsum(dtype=np.int64))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 128
        unfinished = np.flatnonzero(remaining > 127)
        remaining = remaining[unfinished] >> 7
        positions = positions[unfinished] + 1
    data[offsets[1:] - 1] &= 127
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode zigzag varints. Return the integers and the start offset of each."""
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    zigzag = data[ends].astype(np.uint64)
    for offset_from_end in range(1, widths.max(initial=0)):
        unfinished = np.flatnonzero(widths > offset_from_end)
        zigzag[unfinished] = (zigzag[unfinished] << 7) | (
            data[ends[unfinished] - offset_from_end] & 127
        )
    return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(
        np.int64
    ), ends - widths + 1
