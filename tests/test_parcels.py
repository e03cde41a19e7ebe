"""Tests that payload encoding is lossless and keeps shuffles small in the rating and content searches."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfkin.similarity import parcels
from shelfkin.similarity.kernels import contenders
from tests import brute_force, test_content_model, test_rating_model
from tests.support import collect_neighbor_lists, get_shuffle_write_bytes
from tests.test_content_model import word


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.floats(allow_nan=False)))
def test_payload_round_trip_is_bit_exact(integers, doubles):
    doubles = np.array(doubles, np.float64)
    payload = parcels.encode_payload(
        3,
        np.array(integers, np.int64),
        *parcels.dictionary_encode(doubles),
        *parcels.encode_norms(doubles)
    )
    (columns,) = parcels.decode_payloads(payload)
    assert columns[0].tolist() == integers
    assert parcels.dictionary_decode(*columns[1:3]).tobytes() == doubles.tobytes()
    assert parcels.decode_norms(*columns[3:]).tobytes() == doubles.tobytes()


def test_shuffle_bytes_per_rating_are_bounded_across_all_shards(spark):
    rng = random.Random(1)
    vectors = {
        book_id: {
            user_id: rng.randint(1, 9) * 1.0 for user_id in rng.sample(range(900), 30)
        }
        for book_id in range(600)
    }
    neighbors_df = test_rating_model.fit(spark, vectors).neighbors(pad=False)
    assert collect_neighbor_lists(neighbors_df) == brute_force.nearest(
        vectors, 9, half_up=False
    )
    assert get_shuffle_write_bytes(neighbors_df) < 28 * 30 * len(vectors)


def test_common_word_adds_no_candidates_to_rare_word_tiles(spark):
    rng = random.Random(2)
    texts = {
        book_id: " ".join([*map(word, rng.sample(range(900), 8)), "novel"])
        for book_id in range(500)
    }
    neighbors_df = test_content_model.fit(spark, texts).neighbors(pad=False)
    assert collect_neighbor_lists(neighbors_df) == brute_force.nearest(
        brute_force.tfidf(texts, texts), 98
    )
    assert get_shuffle_write_bytes(neighbors_df) < 14 * 98 * len(texts)


def test_contenders_keeps_only_scores_within_slack_of_top_k_or_negative():
    partial_scores = pa.record_batch(
        {
            "id": [1],
            "rec_ids": [[1, 2, 3, 4, 5, 6]],
            "scores": [[1, 0.5, 0.45, 0.45, 0.1, -0.2]],
        }
    )
    (candidates,) = contenders(
        iter([partial_scores]), lambda ids: ids % 2 * 0.25, k=1, min_votes=0, unit=1e-6
    )
    assert candidates.to_pylist() == [
        {
            "id": 1,
            "rec_ids": [2, 3, 6],
            "scores": [0.5, 0.45, -0.2],
            "n_votes": [1, 1, 1],
        }
    ]
