"""Tests that sweeping large tiles gives exact neighbors from few pairs and avoids the chunked search for frequent terms."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfkin.plans.workspace import scratch_scope
from shelfkin.similarity import kernels, sweeps
from shelfkin.similarity.vectors import TileConfig
from tests import brute_force
from tests.support import collect_neighbor_lists, scratch_bytes, get_shuffle_write_bytes
from tests.test_content_model import fit, make_skewed_texts, word
from tests.test_votes import DOUBLES, LONGS, MEMBERS


def build_tile_table(members: dict[int, tuple], min_score: float = 0.0) -> pa.Table:
    rows = [
        {
            "id": i,
            "features": list(v),
            "weights": list(v.values()),
            "asks": is_query,
            "offered": is_candidate,
            "floor": min_score,
        }
        for i, (v, is_query, is_candidate) in members.items()
    ]
    types = [pa.int64(), LONGS, DOUBLES, pa.bool_(), pa.bool_(), pa.float64()]
    return pa.Table.from_pylist(rows, pa.schema(zip(rows[0], types)))


@settings(deadline=None, database=None)
@given(
    MEMBERS,
    st.integers(1, 4),
    st.booleans(),
    st.sampled_from([0.0, 0.0625]),
    st.integers(1, 5),
    st.integers(1, 7),
)
def test_sweep_matches_all_pairs_scoring(
    members, k, skip_self, min_score, block_size, n_copies
):
    tile = build_tile_table(
        {
            i + 100 * copy: member
            for i, member in members.items()
            for copy in range(n_copies)
        },
        min_score,
    )
    actual = pa.concat_tables(sweeps.sweep(tile, k, skip_self, 1e6, 0.5, block_size))
    assert (
        actual.to_pylist()
        == kernels.score_tile(tile, k, skip_self, 1e6, 0.5).to_pylist()
    )


@pytest.mark.parametrize(
    "weights", [np.linspace(1, 0.1, 9000), np.ones(9000)], ids=["distinct", "copies"]
)
def test_sweep_scores_few_pairs_per_member(weights, monkeypatch):
    pair_counts = []

    def spy_strips(tile, query_mask, candidate_mask):
        pair_counts.append(query_mask.sum() * candidate_mask.sum())
        return kernels.strips(tile, query_mask, candidate_mask)

    monkeypatch.setattr(sweeps, "strips", spy_strips)
    tile = build_tile_table(
        {i: ({0: weight}, True, True) for i, weight in enumerate(weights)}
    )
    neighbor_lists = pa.concat_tables(sweeps.sweep(tile, 2, True, 1e6, 0.5, 16))
    assert [set(ids) for ids in neighbor_lists["rec_ids"].to_pylist()] == [
        {1, 2},
        {0, 2},
        *[{0, 1}] * 8998,
    ]
    assert sum(pair_counts) <= 16 * 9000


def test_enlarged_tiles_with_hot_terms_match_brute_force(spark):
    texts = {
        book: text
        for book, text in make_skewed_texts(400, seed=3).items()
        if len(text) < 200
    }
    config = TileConfig(rare=4, pack=12, crowded=16, chunk=6, askers=12, stretch=6)
    model = fit(spark, texts)
    enlarged = model.shared_vectors(config).stretched()
    assert enlarged.sizes.crowded == 96 and enlarged.has_crowds
    assert collect_neighbor_lists(
        model.neighbors(5, sizes=config)
    ) == brute_force.nearest(brute_force.tfidf(texts, texts), 5)


def test_enlarged_tiles_reduce_disk_usage_for_frequent_terms(spark):
    rng, bytes_written = random.Random(5), []
    texts = {
        book: " ".join(map(word, rng.sample(range(20), rng.randint(1, 7))))
        for book in range(900)
    }
    model = fit(spark, texts)
    expected = brute_force.nearest(brute_force.tfidf(texts, texts), 9)
    for scale_factor in (1, 32):
        with scratch_scope(spark):
            neighbors_df = model.neighbors(
                9,
                sizes=TileConfig(
                    crowded=100, chunk=20, askers=40, stretch=scale_factor
                ),
            )
            assert collect_neighbor_lists(neighbors_df) == expected
            bytes_written.append(
                scratch_bytes(spark) + get_shuffle_write_bytes(neighbors_df)
            )
    assert bytes_written[1] < 0.7 * bytes_written[0]
