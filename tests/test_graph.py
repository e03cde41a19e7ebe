"""Tests for graph algorithms on topologies that the sample tables do not cover."""

import random

import pytest

from shelfkin.operators.graph import (
    propagate_donors,
    compute_pagerank,
    find_shortest_paths,
)
from shelfkin.similarity.groups import connected_components
from tests.support import collect_tuples


def make_lists_df(spark, adjacency: dict[int, dict[int, float]]):
    rows = [
        (book_id, list(neighbors), list(neighbors.values()))
        for book_id, neighbors in adjacency.items()
    ]
    return spark.createDataFrame(
        rows, "id long, rec_ids array<long>, scores array<double>"
    )


def test_long_random_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(1_000), 1_000)
    edges = [*zip(chain, chain[1:]), *[(1_999, leaf) for leaf in range(1_000, 1_999)]]
    components_df = connected_components(
        spark.range(2_001), spark.createDataFrame(edges, "id long, rec_id long")
    )
    assert collect_tuples(components_df) == [
        (n, n // 1_000 * 1_000, 1_000 if n < 2_000 else 1) for n in range(2_001)
    ]


def test_donor_propagates_from_best_neighbor_labeled_in_earlier_iteration(spark):
    adjacency = {
        1: {2: 0.9, 20: 0.5},
        2: {10: 0.9},
        3: {1: 0.9, 2: 0.8},
        4: {5: 0.9, 10: 0.0},
        5: {4: 0.9},
    }
    donors_df = spark.createDataFrame([(10,), (20,)], "id long")
    expected = [(1, 20, 1), (2, 10, 1), (3, 20, 2), (4, None, None), (5, None, None)]
    assert (
        collect_tuples(propagate_donors(make_lists_df(spark, adjacency), donors_df))
        == expected
    )


def test_pagerank_distributes_dangling_node_mass_uniformly(spark):
    ranks = collect_tuples(
        compute_pagerank(make_lists_df(spark, {1: {2: 0.4}, 2: {1: 0.0}}), steps=1)
    )
    assert ranks == [
        (1, pytest.approx(0.075 + 0.85 * 0.25), 0),
        (2, pytest.approx(0.075 + 0.85 * 0.75), 1),
    ]


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    neighbors_df = make_lists_df(
        spark, {1: {2: 0.9, 4: 0.7, 3: 0.5}, 2: {3: 0.9, 1: 0.9}, 3: {4: 0.9}}
    )
    paths_df = find_shortest_paths(neighbors_df).filter("book_id = 1")
    assert collect_tuples(paths_df, "rank", "rec_id", "cost", "hops") == [
        (1, 2, 0.1, 1),
        (2, 3, 0.2, 2),
        (3, 4, 0.3, 1),
    ]
