"""Tests for the shuffle volume of the tag similarity search."""

import random

from pyspark.sql import functions as F

from shelfkin.similarity.postings import Postings
from shelfkin.similarity.vectors import TileConfig
from tests import brute_force
from tests.support import collect_neighbor_lists, get_shuffle_write_bytes
from tests.test_content_model import fit, word


def test_candidates_are_packed_and_pruned_by_score_lower_bound_before_shuffle(spark):
    rng = random.Random(5)
    texts = {
        book: " ".join(map(word, rng.sample(range(20), rng.randint(1, 7))))
        for book in range(900)
    }
    model = fit(spark, texts)
    expected = brute_force.nearest(brute_force.tfidf(texts, texts), 98)
    baseline_df = model.neighbors()
    pruned_df = model.neighbors(sizes=TileConfig(crowded=100))
    assert (
        collect_neighbor_lists(baseline_df)
        == collect_neighbor_lists(pruned_df)
        == expected
    )
    assert (
        get_shuffle_write_bytes(pruned_df)
        < get_shuffle_write_bytes(baseline_df)
        < 32 * 98 * len(texts)
    )


def test_probe_visits_each_qualifying_posting_once_in_few_spans(spark):
    postings_df = spark.range(1, 10_001).select(
        F.lit(1).alias("feature"), "id", (F.col("id") / 10_000).alias("reach")
    )
    probe_df = spark.createDataFrame(
        [(1, 0.5, 0.47)], "feature int, reach double, floor double"
    )
    routed_df, spans = Postings.build(postings_df, chunk_size=50).route_to_spans(
        probe_df, width=6
    )
    visited_ids = [
        row.id
        for row in spans.holders.join(routed_df.select("chunk"), "chunk").collect()
    ]
    assert sorted(visited_ids) == list(range(9201, 10_001))
    assert routed_df.count() == 3


def test_single_book_terms_contribute_to_norms_without_being_joined(
    spark, no_broadcast
):
    rng = random.Random(6)
    columns = ("id", "feature", "holders", "family", "raw_weight", "raw_norm")
    model = fit(
        spark,
        {book: " ".join(map(word, rng.sample(range(9000), 8))) for book in range(900)},
    )
    shared_df = model.vocabulary.weigh_shared(model.catalog)
    expected_df = model.weights.filter("holders > 1")
    shared_df = shared_df.select(*columns)
    expected_df = expected_df.select(*columns)
    assert sorted(shared_df.collect()) == sorted(expected_df.collect())
    assert get_shuffle_write_bytes(shared_df) < 0.7 * get_shuffle_write_bytes(
        expected_df
    )
