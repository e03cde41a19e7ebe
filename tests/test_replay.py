"""Tests for the restricted neighbor search that a replay runs."""

from tests import brute_force
from tests.support import collect_neighbor_lists
from tests.test_content_model import TINY_CONFIG, fit, make_skewed_texts


def test_searches_full_catalog_for_requested_books_only(spark):
    texts = make_skewed_texts(200, seed=4)
    query_ids = list(texts)[::7]
    all_neighbors = brute_force.nearest(brute_force.tfidf(texts, texts), 6)
    query_df = spark.createDataFrame(
        [(book,) for book in [*query_ids, 10**9]], "id long"
    )
    assert collect_neighbor_lists(
        fit(spark, texts).neighbors(6, sizes=TINY_CONFIG, of=query_df)
    ) == {book: all_neighbors[book] for book in query_ids}
