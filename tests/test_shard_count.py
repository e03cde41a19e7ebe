"""Tests for the shard count of a padded rating search, which determines how often each basket is replicated."""

from shelfkin.functions.numbers import round_rating_cosine
from shelfkin.similarity.baskets import BasketConfig
from tests.test_rating_model import fit


def test_padding_candidates_are_counted_per_book_not_per_rating(spark):
    model = fit(
        spark,
        {
            book: {book // 2 * 100 + user: 1.0 for user in range(100)}
            for book in range(20)
        },
    )
    search = model.baskets(sizes=BasketConfig(votes_per_task=2200))
    neighbors_df = search.nearest(9, round_rating_cosine, fillers=list(range(20)))
    assert neighbors_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
