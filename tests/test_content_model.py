"""Tests for tag normalization, TF-IDF and content similarity search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfkin.analytics.explanations import explain_content
from shelfkin.operators.catalog import (
    clean_catalog,
    limit_complete_rows,
    normalize_tags,
)
from shelfkin.operators.content_model import ContentModel
from shelfkin.operators.tfidf import count_terms
from shelfkin.plans.workspace import materialize
from shelfkin.similarity.postings import Postings
from shelfkin.similarity.search import FrozenIndex
from shelfkin.similarity.vectors import TileConfig, Vectors
from tests import brute_force
from tests.support import collect_neighbor_lists, create_table_with_seq, collect_tuples

# Small enough that a few hundred books exercise packing, frequent features, chunking, slicing and skew handling.
TINY_CONFIG = TileConfig(
    rare=4, pack=12, crowded=16, chunk=6, askers=40, votes_per_task=60
)

SAMPLE_BOOKS = [
    (1, "Dune", "Sci-Fi,Space,Classic 1965"),
    (2, "Solaris", "sci-fi, space, philosophy"),
    (7, "No tags", None),
    (3, "Пикник", "Фантастика и Классика"),
    (4, "Улитка", "фантастика,или,классика"),
    (5, "Emma; a novel", "classic,romance,romance"),
    (6, "Numbers", "1984"),
    (8, None, "orphan"),
]


def word(number: int) -> str:
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_skewed_texts(n_books: int, seed: int) -> dict[int, str]:
    """Generate texts with skewed word frequencies, many duplicates, near-duplicates, empty texts and one long text."""
    rng = random.Random(seed)
    texts = {}
    for book_id in rng.sample(range(-n_books, 3 * n_books), n_books):
        words = [word(int(rng.paretovariate(0.45))) for _ in range(rng.randrange(8))]
        texts[book_id] = " ".join(
            rng.choice(
                [words] * 4 + [["wb", "wc", "saga"], ["wb", "wc", "saga", *words[:1]]]
            )
        )
    return texts | {10**15: " ".join(word(rng.randrange(400)) for _ in range(1500))}


def fit(spark, texts: dict[int, str]) -> ContentModel:
    return ContentModel.fit(
        create_table_with_seq(
            spark,
            "books",
            [(book_id, "title", tags) for book_id, tags in texts.items()],
        )
    )


@pytest.fixture(scope="module")
def skewed(spark):
    texts = make_skewed_texts(400, seed=1)
    return fit(spark, texts), texts, brute_force.tfidf(texts, texts)


def test_normalize_tags_applies_each_step_once_in_order(spark):
    cases = {
        "A,1,B": "a  b",
        "ab3cd": "abcd",
        "a,  b    c": "a  b  c",
        " É²①٣½ ": " é½ ",
        "ΟΔΟΣ": "οδος",
        None: None,
    }
    books_df = create_table_with_seq(
        spark, "books", [(1, "title", raw_tags) for raw_tags in cases]
    )
    assert [
        tags for _, tags in collect_tuples(normalize_tags(books_df), "seq", "tags")
    ] == list(cases.values())


def test_clean_catalog_keeps_first_title_and_last_tags_of_complete_rows(spark):
    books_df = create_table_with_seq(
        spark,
        "books",
        [(1, None, "x"), (1, "First", "a"), (1, "Second", "B"), (1, "Third", None)],
    )
    assert collect_tuples(clean_catalog(books_df)) == [(1, "First", "b")]


@pytest.mark.parametrize(
    "limit, expected",
    [(3, [1, 2, 3]), (0, [1, 2, 3, 4, 5, 6]), (-1, [1, 2, 3, 4, 5, 6])],
)
def test_limit_counts_only_complete_rows(spark, limit, expected):
    assert [
        book_id
        for (book_id,) in collect_tuples(
            limit_complete_rows(
                create_table_with_seq(spark, "books", SAMPLE_BOOKS), limit
            ),
            "id",
        )
    ] == expected


def test_count_terms_builds_overlapping_ngrams_after_stop_word_removal(spark):
    texts_df = spark.createDataFrame(
        [(1, "да или да x да"), (2, "x")], "id long, tags string"
    )
    assert collect_tuples(count_terms(texts_df)) == [
        (1, "да", 1, 3),
        (1, "да да", 2, 2),
        (1, "да да да", 3, 1),
    ]


def test_model_matches_known_values_on_sample_books(spark):
    model = ContentModel.fit(create_table_with_seq(spark, "books", SAMPLE_BOOKS))
    assert {round(row.idf, 6) for row in model.vocabulary.terms.collect()} == {
        2.252763,
        1.847298,
    }
    weights = dict(collect_tuples(model.weights.filter("id = 5"), "term", "weight"))
    assert (weights["romance"], weights["classic"]) == pytest.approx(
        (0.722044, 0.296043), abs=1e-6
    )
    assert collect_tuples(model.similar_pairs(0.01)) == [
        (1, 2, 0.587372),
        (1, 5, 0.093738),
        (3, 4, 1.0),
    ]
    neighbors = collect_neighbor_lists(model.neighbors())
    assert neighbors[1] == [(2, 0.587372), (5, 0.093738), (3, 0), (4, 0), (6, 0)]
    assert neighbors[6] == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 0)]


@pytest.mark.parametrize(
    "k, sizes", [(98, TileConfig()), (98, TINY_CONFIG), (3, TINY_CONFIG)]
)
def test_neighbors_match_brute_force(skewed, k, sizes):
    model, _, vectors = skewed
    assert collect_neighbor_lists(
        model.neighbors(k, sizes=sizes)
    ) == brute_force.nearest(vectors, k)


def test_unpadded_neighbors_match_brute_force_without_broadcast(skewed, no_broadcast):
    model, _, vectors = skewed
    assert collect_neighbor_lists(
        model.neighbors(5, pad=False, sizes=TINY_CONFIG)
    ) == brute_force.filter_related(brute_force.nearest(vectors, 5))


@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.0])
def test_similar_pairs_match_brute_force(skewed, threshold):
    model, _, vectors = skewed
    all_neighbors = brute_force.nearest(vectors, len(vectors))
    expected = [
        (a, b, score)
        for a, neighbors in all_neighbors.items()
        for b, score in neighbors
        if a < b and score >= threshold
    ]
    assert collect_tuples(model.similar_pairs(threshold, TINY_CONFIG)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "threshold, sizes", [(0.5, TileConfig()), (0.5, TINY_CONFIG), (0.65, TINY_CONFIG)]
)
def test_groups_match_transitive_closure_of_similar_pairs(skewed, threshold, sizes):
    model, _, vectors = skewed
    ids = np.array(list(vectors))
    adjacency = brute_force.cosine_similarities(vectors, vectors).round(6) >= threshold
    closure = np.linalg.matrix_power(adjacency | np.eye(len(ids), dtype=bool), len(ids))
    expected = [
        (book_id, ids[reachable].min(), reachable.sum())
        for book_id, reachable in zip(ids, closure)
    ]
    assert collect_tuples(model.groups(threshold, sizes)) == sorted(expected)


def test_similar_pairs_rejects_zero_threshold(skewed):
    with pytest.raises(ValueError):
        skewed[0].similar_pairs(0)


def test_strong_neighbors_match_brute_force_down_to_min_score(skewed):
    model, _, vectors = skewed
    actual = collect_neighbor_lists(
        model.strong_neighbors(10, min_score=0.4, sizes=TINY_CONFIG)
    )
    assert actual == brute_force.filter_related(
        brute_force.nearest(vectors, 10), min_score=0.4
    )


@pytest.mark.parametrize("sizes", [TileConfig(), TINY_CONFIG])
def test_frozen_index_finds_neighbors_for_new_texts(spark, skewed, sizes):
    model, texts, vectors = skewed
    new_texts = make_skewed_texts(150, seed=2)
    weights_df = model.vocabulary.weigh(
        spark.createDataFrame(list(new_texts.items()), "id long, tags string")
    )
    neighbors_df = FrozenIndex.build(Vectors.gather(model.weights, sizes), 7).nearest(
        weights_df
    )
    assert collect_neighbor_lists(neighbors_df) == brute_force.filter_related(
        brute_force.nearest(brute_force.tfidf(new_texts, texts), 7, vectors)
    )


def test_explanations_are_independent_of_vector_chunk_size(skewed):
    model = skewed[0]
    neighbors_df = materialize(model.neighbors(5))
    assert collect_tuples(
        explain_content(model, neighbors_df, terms_per_piece=2)
    ) == collect_tuples(explain_content(model, neighbors_df, 10**6))


def test_indexes_only_lowest_ids_of_large_near_duplicate_group(spark):
    model = fit(
        spark, {book_id: f"one long saga {word(book_id)}" for book_id in range(300)}
    )
    postings_df = model.shared_vectors(TINY_CONFIG).crowd_postings(copies=4).holders
    assert set(collect_tuples(postings_df, "id")) == {(0,), (1,), (2,), (3,)}


def test_probe_prunes_chunks_that_cannot_reach_score_threshold(spark):
    entries_df = spark.range(1, 10_001).select(
        F.lit(1).alias("feature"), "id", (F.col("id") / 10_000).alias("reach")
    )
    postings = Postings.build(entries_df, chunk_size=50)
    probe_df = spark.createDataFrame(
        [(1, 0.5, 0.49)], "feature int, reach double, floor double"
    )
    scanned_df = postings.holders.join(
        postings.route(probe_df).select("chunk"), "chunk"
    )
    assert scanned_df.filter("reach >= 0.98").count() == 201
    assert scanned_df.count() <= 450
