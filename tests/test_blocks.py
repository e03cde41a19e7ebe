"""Tests for nearest-neighbor search on dense vectors, where nearly all pairs share features."""

import numpy as np
import pytest

from shelfkin.functions.numbers import round_score
from shelfkin.plans.workspace import materialize
from shelfkin.similarity import votes
from shelfkin.similarity.baskets import Baskets, BasketConfig
from shelfkin.similarity.crowds import Crowds
from tests.support import collect_neighbor_lists


@pytest.mark.parametrize("sizes", [{}, {"basket": 250, "block": 300}])
def test_dense_vectors_are_ranked_exactly_without_shuffling_pairs(
    spark, monkeypatch, sizes
):
    monkeypatch.delattr(votes, "in_shards")
    monkeypatch.delattr(Crowds, "build")
    rng = np.random.default_rng(1)
    matrix = (rng.random((300, 12)) - 0.2) * (
        rng.random((300, 12)) < [1, 1, *[0.7] * 10]
    )
    norms = np.linalg.norm(matrix, axis=1)
    cells = [
        (book_id, feature, float(value))
        for (book_id, feature), value in np.ndenumerate(matrix)
        if value
    ]
    vectors = [
        (book_id, int(np.count_nonzero(row)), float(norms[book_id]))
        for book_id, row in enumerate(matrix)
    ]
    scores = (matrix @ matrix.T / np.outer(norms, norms)).round(6) - 2 * np.eye(300)
    excluded_pairs = [
        (book_id, int(scores[book_id].argmax())) for book_id in range(0, 300, 2)
    ]
    scores[tuple(zip(*excluded_pairs))] = -1

    cells_df = materialize(
        spark.createDataFrame(cells, "id long, feature long, value double")
    )
    vectors = materialize(
        spark.createDataFrame(vectors, "id long, n_cells long, norm double")
    )
    search = Baskets.prepare(cells_df, vectors, sizes=BasketConfig(**sizes))
    neighbors_df = search.nearest(
        4,
        round_score,
        excluded=spark.createDataFrame(excluded_pairs, "id long, rec_id long"),
    )
    top_k = (-scores).argsort(axis=1, kind="stable")[:, :4]
    assert collect_neighbor_lists(neighbors_df) == {
        book_id: [(rec_id, scores[book_id, rec_id]) for rec_id in row]
        for book_id, row in enumerate(top_k)
    }
