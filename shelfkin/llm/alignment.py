"""Longest common subsequence (LCS) of two lists of lines, in linear memory (Hirschberg, CACM 1975)."""

from collections.abc import Sequence

import numpy as np


def find_lcs_indices(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`."""
    line_ids = {
        line: line_id for line_id, line in enumerate(set(left).intersection(right))
    }
    common_indices = [index for index, line in enumerate(left) if line in line_ids]
    matched = _align(
        [line_ids[left[index]] for index in common_indices],
        [line_ids[line] for line in right if line in line_ids],
    )
    return [common_indices[index] for index in matched]


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    inner_indices = _align_hirschberg(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + index for index in inner_indices),
        *range(len(left) - suffix_len, len(left)),
    ]


def _align_hirschberg(left: list[int], right: list[int]) -> list[int]:
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    split = int(
        (
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    return _align(left[:mid], right[:split]) + [
        mid + index for index in _align(left[mid:], right[split:])
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    right_ids = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_ids == line_id)),
            out=lengths[1:],
        )
    return lengths


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        (index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
