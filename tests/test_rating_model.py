"""Tests for the rating matrix and the rating-based nearest-neighbor search."""

import random
from collections import defaultdict
from math import hypot
from statistics import mean

import pytest

from shelfkin.operators.list_repair import repair_neighbor_lists
from shelfkin.operators.rating_model import RatingModel, to_distance_entries
from shelfkin.operators.ratings import rating_cells, pivot_ratings_by_user
from shelfkin.plans.workspace import materialize
from shelfkin.similarity.baskets import BasketConfig
from shelfkin.similarity.lists import LISTS_SCHEMA, explode_lists
from tests import brute_force
from tests.support import (
    collect_neighbor_lists,
    create_table_with_seq,
    get_shuffle_write_bytes,
    collect_tuples,
)

# Thresholds low enough that ordinary users count as heavy users, books become hot keys, and padding candidates run out.
TINY_CONFIG = BasketConfig(
    basket=12, votes_per_cell=0, chunk=3, spare_fillers=0, votes_per_task=60
)
UNPRUNED_CONFIG = BasketConfig(basket=12, votes_per_cell=10**6, votes_per_task=200)

SAMPLE_RATINGS = [
    (1, 10, 5.0),
    (1, 11, 3.0),
    (2, 10, 4.0),
    (2, 11, 3.0),
    (2, 12, 1.0),
    (3, 12, 5.0),
    (4, 10, 10.0),
]
SAMPLE_RATINGS += [
    (4, 11, 6.0),
    (5, 13, 0.0),
    (1, 10, 5.0),
    (6, 14, None),
    (99, 12, 2.0),
]


def make_ratings_df(spark, rows):
    return create_table_with_seq(spark, "ratings", [(*row, None) for row in rows])


def fit(spark, vectors: brute_force.Vectors) -> RatingModel:
    rows = [
        (book, user, value or None)
        for book, vector in vectors.items()
        for user, value in vector.items()
    ]
    return RatingModel.fit(make_ratings_df(spark, rows))


def make_skewed_vectors(
    seed: int, values: list[float], n_books: int = 150
) -> brute_force.Vectors:
    """Generate rating vectors where one user rates most books, a few rate many, and every user rates one popular book."""
    rng = random.Random(seed)
    vectors = {}
    for book in rng.sample(range(-50, 500), n_books):
        users = [
            int(rng.paretovariate(0.35)) % 90
            for _ in range(rng.choice([1, 1, 2, 5, 12]))
        ]
        vectors[book] = {
            user: float(rng.choice(values))
            for user in users + [1] * rng.choice([0, 1, 1])
        }
    return vectors | {2**40: {user: float(rng.choice(values)) for user in range(90)}}


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id long")


def test_later_zero_keeps_rating_and_later_null_retracts_it(spark):
    rows = [
        (1, 1, 5.0),
        (1, 1, 0.0),
        (2, 1, 5.0),
        (2, 1, None),
        (3, 1, float("inf")),
        (4, 1, 0.0),
        (None, 1, 2.0),
    ]
    assert collect_tuples(rating_cells(make_ratings_df(spark, rows))) == [
        (1, 1, 5.0, 1),
        (2, 1, 0.0, 4),
        (3, 1, 0.0, 5),
    ]


def test_pivot_includes_all_books_and_only_selected_users(spark):
    pivoted_df = pivot_ratings_by_user(
        rating_cells(make_ratings_df(spark, SAMPLE_RATINGS)), [12, 10]
    )
    assert collect_tuples(pivoted_df) == [
        (1, 0, 5),
        (2, 1, 4),
        (3, 5, 0),
        (4, 0, 10),
        (6, 0, 0),
        (99, 2, 0),
    ]


def test_neighbors_match_expected_distances_for_sample_ratings(spark):
    entries_df = to_distance_entries(
        RatingModel.fit(make_ratings_df(spark, SAMPLE_RATINGS)).neighbors()
    )
    assert {book for (book,) in collect_tuples(entries_df, "book_id")} == {
        1,
        2,
        3,
        4,
        6,
        99,
    }
    expected = [(1, 4, 0.0), (2, 2, 0.024624), (3, 3, 1.0), (4, 6, 1.0), (5, 99, 1.0)]
    assert (
        collect_tuples(entries_df.filter("book_id = 1"), "rank", "rec_id", "distance")
        == expected
    )


def test_distance_rounds_half_up(spark):
    # Both vectors have a squared norm of 640 and their dot product is 49, so the distance is exactly 0.9234375.
    vector = [7, 7, 7, 7, 10, 10, 10, 12]
    model = fit(
        spark,
        {
            book: {book * i * 97**book: float(r) for i, r in enumerate(vector)}
            for book in (1, 2)
        },
    )
    assert collect_tuples(to_distance_entries(model.neighbors()), "distance") == [
        (0.923438,),
        (0.923438,),
    ]


@pytest.mark.parametrize(
    "sizes",
    [BasketConfig(), TINY_CONFIG, UNPRUNED_CONFIG],
    ids=["default", "tiny", "unpruned"],
)
@pytest.mark.parametrize(
    "values",
    [[5], [0, -1, *range(1, 11)], [-3, -2, 2, 3]],
    ids=["equal", "usual", "opposed"],
)
def test_neighbors_match_brute_force(spark, values, sizes):
    vectors = make_skewed_vectors(1, values)
    assert collect_neighbor_lists(
        fit(spark, vectors).neighbors(sizes=sizes)
    ) == brute_force.nearest(vectors, 9, half_up=False)


@pytest.mark.parametrize(
    "sizes", [BasketConfig(), TINY_CONFIG], ids=["default", "tiny"]
)
def test_zero_similarity_ranks_above_negative_similarity(spark, sizes):
    vectors = {book: {0: 1.0 + book % 4, book: 3.0} for book in range(1, 80)}
    vectors |= {100: {0: -2.0}, 200: {200: 4.0}, 300: {300: 0.0}}
    neighbor_lists = collect_neighbor_lists(fit(spark, vectors).neighbors(sizes=sizes))
    assert [book for book, _ in neighbor_lists[100][:3]] == [200, 300, 4]
    assert neighbor_lists == brute_force.nearest(vectors, 9, half_up=False)


def test_neighbors_respect_query_and_candidate_subsets_without_broadcast(
    spark, no_broadcast
):
    vectors = make_skewed_vectors(2, [-1, *range(1, 11)])
    query_ids = list(vectors)[:60]
    candidate_ids = list(vectors)[40:]
    result_df = fit(spark, vectors).neighbors(
        4, of=ids(spark, query_ids), among=ids(spark, candidate_ids), sizes=TINY_CONFIG
    )
    all_neighbors = brute_force.nearest(vectors, len(vectors), half_up=False)
    assert collect_neighbor_lists(result_df) == {
        a: [entry for entry in all_neighbors[a] if entry[0] in candidate_ids][:4]
        for a in query_ids
    }


def test_distances_include_all_co_rated_books(spark):
    vectors = make_skewed_vectors(3, [-1, *range(1, 11)])
    query_ids = list(vectors)[-20:]
    all_neighbors = brute_force.nearest(vectors, len(vectors), half_up=False)
    pairs = [
        (a, b, len(vectors[a].keys() & vectors[b]), round(1 - s, 6))
        for a in query_ids
        for b, s in all_neighbors[a]
    ]
    assert collect_tuples(
        fit(spark, vectors).distances(ids(spark, query_ids), TINY_CONFIG)
    ) == sorted(pair for pair in pairs if pair[2])


@pytest.mark.parametrize(
    "sizes", [BasketConfig(), TINY_CONFIG], ids=["default", "tiny"]
)
def test_centered_neighbors_match_brute_force(spark, sizes):
    vectors = make_skewed_vectors(4, [*range(1, 11)])
    user_means = {
        user: mean(v[user] for v in vectors.values() if user in v) for user in range(90)
    }
    centered = {
        book: {user: value - user_means[user] for user, value in v.items()}
        for book, v in vectors.items()
    }
    expected = []
    for a, neighbors in brute_force.filter_related(
        brute_force.nearest(centered, len(centered))
    ).items():
        entries = [
            (a, b, score, len(vectors[a].keys() & vectors[b])) for b, score in neighbors
        ]
        expected += [entry for entry in entries if entry[3] >= 3][:9]
    result_df = explode_lists(fit(spark, vectors).centered_neighbors(sizes=sizes))
    assert collect_tuples(result_df, "id", "rec_id", "score", "n_votes") == sorted(
        expected
    )


def test_strong_neighbors_match_brute_force_above_min_score(spark):
    vectors = make_skewed_vectors(5, [-1, *range(1, 11)])
    actual = collect_neighbor_lists(
        fit(spark, vectors).strong_neighbors(min_score=0.7, sizes=TINY_CONFIG)
    )
    expected = brute_force.filter_related(
        brute_force.nearest(vectors, 9, half_up=False), min_score=0.7
    )
    assert {
        book: neighbors for book, neighbors in actual.items() if neighbors
    } == expected


@pytest.mark.parametrize("depth", [9, 12])
def test_repaired_lists_match_full_recompute(spark, depth):
    vectors = make_skewed_vectors(6, [0, -1, *range(1, 11)])
    neighbor_lists = collect_neighbor_lists(fit(spark, vectors).neighbors(depth))
    first_batch = {
        min(vectors): {5: 9.0, 700: 1.0},
        list(vectors)[3]: {1: 0.0},
        -999: {800: 3.0},
        999: {2: 4.0, 3: 4.0},
    }
    second_batch = {
        999: {2: -4.0},
        2**40: {1: 1.0, 2: 5.0},
        max(set(vectors) - {2**40}): {1: 7.0},
    }
    for changes in (first_batch, second_batch):
        previous_rows = [
            (book, *map(list, zip(*neighbors)))
            for book, neighbors in neighbor_lists.items()
        ]
        vectors |= changes
        model = fit(spark, vectors)
        previous_df = spark.createDataFrame(previous_rows, LISTS_SCHEMA)
        neighbor_lists |= collect_neighbor_lists(
            repair_neighbor_lists(
                previous_df, ids(spark, changes), model, model, 9, depth
            )
        )
        recomputed = brute_force.nearest(vectors, depth, half_up=False)
        assert neighbor_lists == {
            book: neighbors[: max(len(neighbor_lists[book]), 9)]
            for book, neighbors in recomputed.items()
        }


def make_heavy_user_model(
    spark, n_light_ratings: int, n_books: int, books_per_heavy_user: int
) -> RatingModel:
    """Build a model of light users with eight books each and ten heavy users with about `books_per_heavy_user` each."""
    light_df = spark.range(n_light_ratings).selectExpr(
        f"pmod(hash(id), {n_books}L) as book_id", "id div 8 as user_id"
    )
    heavy_df = spark.range(10 * n_books).filter(
        f"pmod(hash(id, 1), {n_books}) < {books_per_heavy_user}"
    )
    cells_df = light_df.union(
        heavy_df.selectExpr("id div 10", "-1 - id % 10")
    ).distinct()
    return RatingModel.from_cells(
        materialize(cells_df.selectExpr("*", "1d + pmod(hash(*), 10) as rating"))
    )


def test_heavy_user_basket_is_shuffled_per_shard_not_per_book(spark):
    neighbors_df = make_heavy_user_model(spark, 0, 3000, 1000).neighbors(pad=False)
    neighbors_df.collect()
    assert 0 < get_shuffle_write_bytes(neighbors_df) < 2_000_000
    small_shards_df = make_heavy_user_model(spark, 0, 300, 100).neighbors(
        pad=False, sizes=BasketConfig(votes_per_task=5000)
    )
    assert 20 <= small_shards_df.rdd.getNumPartitions() <= 24


def test_heavy_user_approximation_has_high_recall_and_exact_scores(spark):
    model = make_heavy_user_model(spark, 40_000, 6000, 1500)
    exact = collect_neighbor_lists(model.neighbors())
    approximate = collect_neighbor_lists(model.strong_neighbors())
    vectors = defaultdict(dict)
    for book, user, rating in model.cells.collect():
        vectors[book][user] = rating
    n_strong = n_hits = 0
    for book, neighbors in approximate.items():
        strong_scores = [score for _, score in exact[book] if score >= 0.1]
        n_strong += len(strong_scores)
        n_hits += sum(
            score >= strong_scores[-1] for _, score in neighbors[: len(strong_scores)]
        )
        for neighbor, score in neighbors:
            dot = sum(
                rating * vectors[neighbor].get(user, 0)
                for user, rating in vectors[book].items()
            )
            assert (
                abs(
                    score
                    - dot
                    / hypot(*vectors[book].values())
                    / hypot(*vectors[neighbor].values())
                )
                < 1e-6
            )
    assert 0.9 * n_strong <= n_hits < n_strong
