"""NumPy routines for the sparse suffix array: selecting minimiser positions and matching the suffixes at them.

A *window* is a sequence of `min_words` consecutive words. Its *anchor* is the word n-gram in it with the lowest hash,
the leftmost on a tie. Identical windows have their anchor at the same offset, and adjacent windows usually share one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfkin.llm.words import hash_word_ngrams


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, word position, and the starts of the first and last windows using it."""

    hashes: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


@dataclass(frozen=True)
class Minimisers:
    """Minimiser sampling scheme that selects about two of every `min_words - gram_words + 2` positions."""

    min_words: int = 50
    gram_words: int = 16

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.min_words:
            raise ValueError("An anchor needs from 1 to min_words words.")

    def anchors(self, word_hashes: np.ndarray) -> Anchors:
        """Select the anchors of all windows in a text, given its word hashes."""
        ngram_hashes = hash_word_ngrams(word_hashes, self.gram_words)
        ngrams_per_window = self.min_words - self.gram_words + 1
        min_hashes = ngram_hashes
        min_positions = np.arange(len(ngram_hashes))
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                min_positions[step:],
                min_positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            width = width + step
        first_windows = np.flatnonzero(np.diff(min_positions, prepend=-1))
        return Anchors(
            min_hashes[first_windows],
            min_positions[first_windows],
            first_windows,
            np.append(first_windows, len(min_positions))[1:] - 1,
        )


def match_suffixes(
    word_ids: np.ndarray, max_offset: int, doc_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of each anchor's windows: those also in another document, and those also in a lower-ranked one.

    `word_ids` has one row per anchor: `max_offset` words of left context, then a full window starting at the anchor,
    padded with -1. Both masks have one column per offset from the window start to the anchor, from 0 to `max_offset`.

    The suffixes are sorted, and adjacent ones are compared to get their longest common prefix (LCP). Matches are then
    extended to the left one word at a time, with each added word reducing the required LCP length by one.
    """
    suffixes = np.ascontiguousarray(word_ids[:, max_offset:], ">i4")
    n_rows, min_words = suffixes.shape
    order = suffixes.view(f"S{suffixes.strides[0]}").ravel().argsort()
    word_ids = word_ids[order]
    doc_ranks = doc_ranks[order]
    equals_previous = (word_ids[1:, max_offset:] == word_ids[:-1, max_offset:]) & (
        word_ids[1:, max_offset:] >= 0
    )
    lcp_lengths = np.append(
        0, np.logical_and.accumulate(equals_previous, axis=1).sum(axis=1)
    )

    shared_mask, later_mask = np.zeros((2, n_rows, max_offset + 1), bool)
    rows = np.arange(n_rows)
    left_groups = np.zeros(n_rows, np.int64)
    vocab_size = int(word_ids.max()) + 1
    for offset in range(max_offset + 1):
        can_extend = word_ids[rows, max_offset - offset] >= 0
        rows = rows[can_extend]
        left_groups = np.unique(
            left_groups[can_extend] * vocab_size + word_ids[rows, max_offset - offset],
            return_inverse=True,
        )[1]
        right_groups = np.cumsum(lcp_lengths < min_words - offset)[rows]
        window_ids = np.unique(
            right_groups * n_rows + left_groups, return_inverse=True
        )[1]
        min_ranks = np.full(n_rows, doc_ranks.max())
        max_ranks = np.full(n_rows, doc_ranks.min())
        np.minimum.at(min_ranks, window_ids, doc_ranks[rows])
        np.maximum.at(max_ranks, window_ids, doc_ranks[rows])
        shared_mask[order[rows], offset] = min_ranks[window_ids] < max_ranks[window_ids]
        later_mask[order[rows], offset] = min_ranks[window_ids] < doc_ranks[rows]
    return shared_mask, later_mask
