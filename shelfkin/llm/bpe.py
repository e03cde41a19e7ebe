"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pattern splits text into pre-tokens. Pre-tokens that are already in the vocabulary are resolved with a minimal
perfect hash. The rest are merged from their bytes, lowest rank first, using a heap over a linked list. The vocabulary
is broadcast, each worker keeps a bounded cache of resolved pre-tokens, and no shuffle is required.
"""

from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfkin.llm.batches import map_columns
from shelfkin.llm.documents import text_bytes
from shelfkin.llm.perfect_hash import PerfectHash
from shelfkin.llm.piece_cache import PieceCache
from shelfkin.llm.pre_tokens import (
    SAFE_SPLIT_PATTERN,
    build_character_classes,
    find_pre_token_bounds,
)

BLOCK_CHARS = 1 << 20
ID_BYTES = 4
MAX_REMEMBERED = 1_300_000
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Encoding(NamedTuple):
    """The token ids of a text, with the character count and token count of each pre-token."""

    ids: np.ndarray
    piece_chars: np.ndarray
    piece_tokens: np.ndarray


class Tokenizer:
    """A byte-level BPE tokenizer without special tokens.

    `ranks` maps each token to its id and must include all 256 single bytes.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        self._ranks = dict(ranks)
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        by_slot = [tokens[index] for index in self._hash.slots(tokens).argsort()]
        self._slots = [(token, pack("=i", ranks[token])) for token in by_slot]
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [
                by_rank.get(rank, _REPLACEMENT_CHAR_BYTES)
                for rank in range(max(by_rank) + 2)
            ],
            pa.binary(),
        )
        self._classes = build_character_classes()
        self._remembered = PieceCache(MAX_REMEMBERED)

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizer from a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: Sequence[str]) -> list[Encoding]:
        """Encode a batch of texts together, so that repeated pre-tokens share a single lookup."""
        joined = "".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        blocks = [Encoding(*np.zeros((3, 0), np.int32))]
        start = 0
        while start < len(joined):
            split_match = SAFE_SPLIT_PATTERN.search(joined, start + BLOCK_CHARS)
            end = split_match.end() if split_match else len(joined)
            text_starts = (
                text_bounds[(text_bounds > start) & (text_bounds < end)] - start
            )
            blocks.append(self._encode_block(joined[start:end], text_starts))
            start = end
        ids, char_counts, token_counts = map(np.concatenate, zip(*blocks))
        piece_bounds = np.append(0, char_counts.cumsum()).searchsorted(text_bounds)
        id_bounds = np.append(0, token_counts.cumsum())
        return [
            Encoding(
                ids[id_bounds[a] : id_bounds[b]], char_counts[a:b], token_counts[a:b]
            )
            for a, b in pairwise(piece_bounds)
        ]

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        clamped_ids = np.minimum(
            np.asarray(ids, np.int32).view(np.uint32), len(self._tokens) - 1
        )
        return _get_sizes_and_buffer(self._tokens.take(clamped_ids))[1].to_pybytes()

    def packed_ids(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each pre-token, packed as `ID_BYTES` bytes per id."""
        return self._remembered.values(pieces, self._resolve)

    def _resolve(self, pieces: list[bytes]) -> Iterator[bytes]:
        for piece, slot in zip(pieces, self._hash.slots(pieces).tolist()):
            token, packed = self._slots[slot]
            yield packed if token == piece else self._merge(piece)

    def _encode_block(self, text: str, text_starts: np.ndarray) -> Encoding:
        data = text.encode()
        bounds = find_pre_token_bounds(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), text_starts, self._classes
        )
        # Read as int8, UTF-8 continuation bytes are exactly the values below -64.
        char_starts = np.flatnonzero(np.frombuffer(data + b" ", np.int8) >= -64)
        buffers = [None, pa.py_buffer(char_starts[bounds]), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        resolved = pa.array(
            self.packed_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        sizes, packed = _get_sizes_and_buffer(resolved.take(pieces.indices))
        return Encoding(
            np.frombuffer(packed, np.int32),
            np.diff(bounds).astype(np.int32),
            sizes // ID_BYTES,
        )

    def _merge(self, data: bytes) -> bytes:
        """Apply BPE merges, lowest rank first and leftmost on ties. Parts form a linked list keyed by start offset."""
        get_rank, size = self._ranks.get, len(data)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if middle < 0 or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_start[start]]))
            start = next_start[start]
        return pack(f"={len(ids)}i", *ids)


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning `passthrough_cols` and the token `ids`.

    With `round_trip`, also return a `decoded` column holding the bytes decoded from those ids.

    Null or empty text produces no tokens. Rows are encoded independently, so null document ids, duplicate rows and
    empty input need no special handling.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: list[bytes]) -> Iterator[tuple]:
        for ids, *_ in tokenizer_bc.value.encode(
            [text.decode(errors="replace") for text in texts]
        ):
            yield (ids, tokenizer_bc.value.decode(ids)) if round_trip else (ids,)

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_columns(docs, passthrough_cols, [text_bytes()], schema, encode_batch)


def decode_documents(
    rows: DataFrame,
    tokenizer: Tokenizer,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Decode the `ids` column, returning `passthrough_cols` and the `decoded` bytes.

    A null array is treated as empty, and a null token id as out of vocabulary.
    """
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: list[list[int | None] | None]) -> Iterator[tuple]:
        for ids in id_lists:
            yield (
                tokenizer_bc.value.decode(
                    [-1 if token_id is None else token_id for token_id in ids or ()]
                ),
            )

    return map_columns(rows, passthrough_cols, ["ids"], "decoded binary", decode_batch)


def _get_sizes_and_buffer(values: pa.BinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Return the byte length of each value and the contiguous data buffer. The array must not be a slice."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1)
    return np.diff(bounds), data[: bounds[-1]]
