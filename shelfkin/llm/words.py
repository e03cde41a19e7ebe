"""Hashing of words and word shingles in UTF-8 text, processed in blocks to avoid building one large token list."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

BLOCK_BYTES = 1 << 15
SHINGLE_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")
# Must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


def split_into_blocks(text: bytes) -> Iterator[bytes]:
    """Split text on whitespace boundaries into blocks of roughly `BLOCK_BYTES` bytes."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + BLOCK_BYTES)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end


def hash_words(text: bytes) -> np.ndarray:
    """Return a well-mixed 64-bit hash of every word."""
    block_hashes = [np.empty(0, np.uint64)]
    for block in split_into_blocks(text):
        codes = np.frombuffer(block, np.uint8)
        block_hashes.append(_hash_spans(codes + np.uint8(1), *find_word_bounds(codes)))
    hashes = np.concatenate(block_hashes)
    hashes ^= hashes >> 32
    hashes *= _HASH_BASE
    return hashes ^ (hashes >> 29)


def hash_word_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed hash of every n-gram of `ngram_size` consecutive word hashes."""
    return _hash_spans(
        word_hashes,
        slice(max(len(word_hashes) - ngram_size + 1, 0)),
        slice(ngram_size, None),
    ).view(np.int64)


def find_word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in an array of bytes or code points."""
    in_word = np.zeros(len(codes) + 2, bool)
    in_word[1:-1] = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_shingles(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all shingles of `size` words, ASCII-lowercased and joined by a single space.

    A text with fewer than `size` words yields a single shingle, and a text without words yields none.
    """
    words: list[bytes] = []
    is_short = True
    for block in split_into_blocks(text.lower()):
        words = words[max(len(words) - size + 1, 0) :] + block.split()
        if len(words) >= size:
            is_short = False
            shingles = map(b" ".join, zip(*[words[offset:] for offset in range(size)]))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
                np.uint64,
                len(words) - size + 1,
            )
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], np.uint64)


def _hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute the polynomial hash of each span from differences of prefix sums."""
    powers, inverse_powers = (
        _get_default_powers()
        if len(values) < 2 * BLOCK_BYTES
        else _compute_powers(len(values))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def _compute_powers(count: int) -> list[np.ndarray]:
    return [
        np.full(count, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _get_default_powers() -> list[np.ndarray]:
    return _compute_powers(2 * BLOCK_BYTES)
