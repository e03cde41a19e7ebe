"""Tests for hybrid neighbor lists that combine the content and rating models."""

from collections import Counter

from shelfkin.operators.blends import build_hybrid_neighbors
from shelfkin.similarity.lists import LISTS_SCHEMA
from tests.support import get_shuffle_write_bytes
from tests.test_packing import make_random_lists


def test_hybrid_neighbors_are_exact_and_shuffle_each_packed_list_once(
    spark, no_broadcast
):
    content_lists = make_random_lists(500, 98)
    rating_lists = make_random_lists(510, 4)[5:]
    expected = []
    total_scores = {book_id: Counter() for book_id in range(510)}
    for book_id, rec_ids, scores in content_lists + rating_lists:
        total_scores[book_id].update(dict(zip(rec_ids, scores)))
    for book_id, scores in total_scores.items():
        top_k = sorted((-round(score, 6), rec_id) for rec_id, score in scores.items())[
            :10
        ]
        expected += [
            (book_id, rank, rec_id, -neg_score)
            for rank, (neg_score, rec_id) in enumerate(top_k, 1)
        ]
    hybrid_df = build_hybrid_neighbors(
        *[
            spark.createDataFrame(lists, LISTS_SCHEMA)
            for lists in (content_lists, rating_lists)
        ]
    )
    assert (
        sorted(
            (row.book_id, row.rank, row.rec_id, row.score)
            for row in hybrid_df.collect()
        )
        == expected
    )
    assert get_shuffle_write_bytes(hybrid_df) < 7 * 98 * 500
