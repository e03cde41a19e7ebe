"""Array-based union-find, which lets a task reduce any number of edges to one per node."""

import numpy as np


def find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path compression to `parents` in place."""
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair of nodes in place, keeping the smaller index as the root."""
    while len(left):
        left = find_roots(parents, left)
        right = find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
