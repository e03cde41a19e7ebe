"""Tests for explanations: correctness against a pure-Python reference, and shuffle size."""

import random
from math import floor

import pytest

from shelfkin.analytics.explanations import explain_content, round_contribution
from shelfkin.plans.workspace import materialize
from shelfkin.similarity.lists import explode_related
from tests.support import get_shuffle_write_bytes, collect_tuples
from tests.test_content_model import fit, word


@pytest.fixture(scope="module")
def listed(spark):
    rng = random.Random(3)
    model = fit(
        spark,
        {
            book_id: " ".join(word(rng.randrange(60)) for _ in range(30))
            for book_id in range(150)
        },
    )
    return model, materialize(model.neighbors())


def test_vectors_are_not_shuffled_per_neighbor_pair(listed, no_broadcast):
    explanations_df = explain_content(*listed)
    n_pairs = len(explanations_df.collect())
    assert n_pairs == 150 * 98
    assert get_shuffle_write_bytes(explanations_df) < 80 * n_pairs


@pytest.mark.parametrize("terms_per_block", [1500, 10**6])
def test_explanations_are_exact_for_any_block_size(listed, terms_per_block):
    (model, neighbors_df), vectors, expected = listed, {}, []
    for book_id, term, weight in collect_tuples(model.weights, "id", "term", "weight"):
        vectors.setdefault(book_id, {})[term] = weight
    for book_id, rec_id, score in collect_tuples(
        explode_related(neighbors_df), "id", "rec_id", "score"
    ):
        book_vector, rec_vector = vectors[book_id], vectors[rec_id]
        contributions = {
            term: floor(
                book_vector[term] * rec_vector[term] * 1e9 + round_contribution.offset
            )
            for term in book_vector.keys() & rec_vector
        }
        top_term = min(
            contributions,
            key=lambda term: (-contributions[term], -term.count(" "), term),
        )
        expected.append(
            (
                book_id,
                rec_id,
                score,
                len(contributions),
                top_term,
                contributions[top_term] / 1e9,
            )
        )
    assert (
        collect_tuples(
            explain_content(model, neighbors_df, terms_per_block=terms_per_block)
        )
        == expected
    )
