"""A hierarchical index of 64-bit fingerprints sorted in Gray code order (Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node covers a few adjacent nodes of the level
below and stores, as a mask and a pattern, the bits common to all its fingerprints that no ancestor already stores. A
search accumulates the Hamming distance as it descends and prunes a subtree as soon as the threshold is exceeded.
"""

from collections.abc import Iterator

import numpy as np

from shelfkin.llm.forest import find_roots, union_pairs

FAN_OUT = 4
FRONTIER_ROWS = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of distinct unsigned `fingerprints`. Only those that match on the bits of `equal_mask` are paired."""

    def __init__(self, fingerprints: np.ndarray, equal_mask: int = 0):
        self.equal_mask = np.uint64(equal_mask)
        self.fingerprints = fingerprints[
            np.lexsort(gray_rank(np.stack([fingerprints, fingerprints & equal_mask])))
        ]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self.fingerprints
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            masks = (
                ~(and_bits ^ or_bits)
                & np.repeat(parent_and ^ parent_or, FAN_OUT)[: len(and_bits)]
            )
            self.levels.append((masks, and_bits & masks))
            and_bits, or_bits = parent_and, parent_or

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of indices pairing each fingerprint with every earlier one within `max_distance`."""
        all_indices = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self.levels),
                all_indices,
                np.zeros_like(all_indices),
                np.zeros(len(all_indices), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            if len(queries) > FRONTIER_ROWS:
                halves = [
                    np.array_split(column, 2) for column in (queries, nodes, distances)
                ]
                stack += [(level, *half) for half in zip(*halves)]
            elif level:
                stack.append(
                    (
                        level - 1,
                        *self._descend(
                            level - 1, queries, nodes, distances, max_distance
                        ),
                    )
                )
            else:
                yield queries, nodes

    def roots(self, max_distance: int) -> np.ndarray:
        """Return the representative of each fingerprint's connected component, linking pairs within `max_distance`."""
        parents = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            union_pairs(parents, left, right)
        return self.fingerprints[find_roots(parents, np.arange(len(parents)))]

    def _descend(
        self,
        level: int,
        askers: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        masks, patterns = self.levels[level]
        children = parents[:, None] * FAN_OUT + np.arange(FAN_OUT)
        rows, columns = np.nonzero(children * FAN_OUT**level < askers[:, None])
        askers = askers[rows]
        nodes = children[rows, columns]
        diff_bits = (self.fingerprints[askers] & masks[nodes]) ^ patterns[nodes]
        distances = distances[rows] + np.bitwise_count(diff_bits)
        is_candidate = (distances <= max_distance) & (diff_bits & self.equal_mask == 0)
        return askers[is_candidate], nodes[is_candidate], distances[is_candidate]
