"""Shuffle payloads: numeric data sent from one task to another as a single row of compressed columns.

Shuffling short vectors row by row takes about three times as many bytes. Here each column is split into byte planes
(bytes of equal significance) before compression, so small or repetitive values are cheap. The encoding is lossless.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYLOAD_SCHEMA = "shard int, sizes array<long>, planes array<binary>"
# Buffer this much input before encoding, so that payloads stay large even when there are many shards.
BYTES_PER_BUFFER = 32 << 20


def buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_BUFFER:
            yield pa.Table.from_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, in ascending order."""
    order = keys.argsort(kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def encode_payload(shard: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode integer columns, which may differ in length, as a single payload row for `shard`."""
    codec, planes = pa.Codec("zstd"), []
    for column in columns:
        values = np.ascontiguousarray(column, np.int64)
        for byte_index, is_used in enumerate(
            np.bitwise_or.reduce(values, keepdims=True).view(np.uint8)
        ):
            planes.append(
                codec.compress(
                    values.view(np.uint8)[byte_index::8].copy(), asbytes=True
                )
                if is_used
                else b""
            )
    sizes = [len(column) for column in columns]
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "sizes": [sizes], "planes": [planes]}
    )


def decode_payloads(rows: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Yield the decoded columns of each payload, skipping rows that have no payload."""
    codec = pa.Codec("zstd")
    rows = rows.select(["sizes", "planes"]).drop_null()
    for sizes, planes in zip(rows["sizes"].to_pylist(), rows["planes"]):
        columns = [np.zeros(size, np.int64) for size in sizes]
        for plane_index, plane in enumerate(planes.as_py()):
            if plane:
                values = columns[plane_index // 8]
                values.view(np.uint8)[plane_index % 8 :: 8] = np.frombuffer(
                    codec.decompress(plane, len(values)), np.uint8
                )
        yield columns


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode low-cardinality doubles as two integer columns: distinct bit patterns and codes."""
    encoded = pa.array(values.view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def dictionary_decode(dictionary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return dictionary.view(np.float64)[codes]


def encode_norms(norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode norms as float32 squares plus XOR residuals, which are zero for integer-valued vectors."""
    with np.errstate(over="ignore"):
        squares = np.square(norms).astype(np.float32)
    return squares.view(np.uint32), norms.view(np.int64) ^ np.sqrt(
        squares, dtype=np.float64
    ).view(np.int64)


def decode_norms(squares: np.ndarray, residual_bits: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares.astype(np.uint32).view(np.float32), dtype=np.float64)
    return (roots.view(np.int64) ^ residual_bits).view(np.float64)
