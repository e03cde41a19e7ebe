"""Tests block-wise topic fitting against a per-book reference implementation."""

import numpy as np

from shelfkin.learning import topics


def test_topic_counts_are_aggregated_per_term_and_block(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((6, 3))
    term_counts = rng.integers(0, 3, (50, 6))
    expected = np.zeros((6, 3))
    for occurrences in term_counts[term_counts.any(axis=1), :, None]:
        mixture = np.ones(3)
        for _ in range(topics.TOPIC_MIX_ITERATIONS):
            topic_counts = (
                occurrences * weights * mixture / (weights @ mixture)[:, None]
            )
            mixture = topic_counts.sum(axis=0)
        expected += topic_counts

    rows = [
        (book, str(term), int(n))
        for (book, term), n in np.ndenumerate(term_counts)
        if n
    ]
    block_terms_df, n_blocks = topics._group_into_blocks(
        spark.createDataFrame(rows, "id long, term string, occurrences long")
    )
    weights_df = spark.createDataFrame(
        zip("012345", weights.tolist()), "term string, weights array<double>"
    )
    block_counts = topics._fit_topic_mixtures(
        block_terms_df, n_blocks, weights_df, 3, by_word=True
    ).collect()
    assert len(block_counts) <= 6 * n_blocks
    assert np.allclose(
        [
            np.sum([row.n for row in block_counts if row.term == term], axis=0)
            for term in "012345"
        ],
        expected,
    )
