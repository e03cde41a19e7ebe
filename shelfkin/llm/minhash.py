"""MinHash fingerprints computed over a text's set of word shingles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from shelfkin.llm.batches import map_columns
from shelfkin.llm.documents import text_bytes
from shelfkin.llm.words import hash_word_ngrams, hash_words

# b-bit MinHash: a fingerprint keeps the low 16 bits of each minimum (Li and König, WWW 2010).
MINHASH_DTYPE = np.dtype("<u2")
SHINGLES_PER_BLOCK = 1024


@dataclass(frozen=True)
class MinHasher:
    """Computes the minimum shingle hash under each permutation `a * x + b` modulo 2^32, where `a` is odd."""

    n_permutations: int = 128
    shingle_words: int = 5
    seed: int = 0

    def fingerprint(self, text: bytes) -> bytes:
        multipliers, offsets = self._coefficients
        min_hashes = np.full(self.n_permutations, 2**32 - 1, np.uint32)
        hashes = (self._shingles(text) >> 32).astype(np.uint32)
        for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
            permuted = multipliers * hashes[start : start + SHINGLES_PER_BLOCK]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(MINHASH_DTYPE).tobytes()

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        hashes = np.sort(self._shingles(text))
        return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate Jaccard similarity as the fraction of permutations on which two fingerprints match."""
        item_size = MINHASH_DTYPE.itemsize
        starts = F.sequence(
            F.lit(1), F.lit(self.n_permutations * item_size), F.lit(item_size)
        )
        matches = F.filter(
            starts,
            lambda start: F.substring(left, start, item_size)
            == F.substring(right, start, item_size),
        )
        return F.size(matches) / self.n_permutations

    def _shingles(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text.lower())
        return hash_word_ngrams(
            word_hashes, min(self.shingle_words, max(len(word_hashes), 1))
        )

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        random_values = [
            xxh32_intdigest(str(i).encode(), self.seed)
            for i in range(2 * self.n_permutations)
        ]
        multipliers, offsets = np.array(random_values, np.uint32).reshape(2, -1, 1)
        return multipliers | 1, offsets


def fingerprint_texts(
    df: DataFrame,
    columns: Mapping[str, str | Column],
    hasher: MinHasher = MinHasher(),
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and a binary fingerprint of each text column in `columns`, named by its key.

    ASCII case and whitespace differences are ignored. A text shorter than the shingle size is treated as one shingle.
    All texts without words, including null, have the same fingerprint. Null ids and duplicate rows are preserved, and
    empty input returns an empty DataFrame.
    """

    def fingerprint_batch(*text_columns: list[bytes]) -> zip:
        cached_fingerprint = cache(hasher.fingerprint)
        return zip(*[map(cached_fingerprint, column) for column in text_columns])

    schema = ", ".join(f"`{name}` binary" for name in columns)
    return map_columns(
        df,
        keep,
        [text_bytes(text) for text in columns.values()],
        schema,
        fingerprint_batch,
    )
