"""Tests for packed neighbor lists and the user recommendations aggregated from them."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfkin.functions.numbers import round_score
from shelfkin.operators.user_recs import recommend_from_user_items
from shelfkin.similarity.lists import LISTS_SCHEMA
from shelfkin.similarity.packing import pack, unpack
from tests.support import collect_neighbor_lists, get_shuffle_write_bytes

SCORES = st.floats(min_value=0) | st.integers(0, 10**6).map(lambda micros: micros / 1e6)
LISTS = st.lists(st.dictionaries(st.integers(-(2**63), 2**63 - 1), SCORES), min_size=2)
USER_ITEMS_SCHEMA = "user_id long, book_id long, factor double"


@settings(deadline=None, database=None)
@given(LISTS)
def test_pack_unpack_round_trip_is_lossless(neighbor_lists):
    rows = [
        {"id": i, "rec_ids": list(neighbors), "scores": list(neighbors.values())}
        for i, neighbors in enumerate(neighbor_lists)
    ]
    schema = pa.schema(
        {
            "id": pa.int64(),
            "rec_ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
    )
    (batch,) = pack(pa.Table.from_pylist(rows, schema)).to_batches()
    assert unpack(batch).to_pylist() == rows
    assert unpack(batch.slice(1)).to_pylist() == rows[1:]


def make_random_lists(n_books: int, length: int) -> list[tuple]:
    rng = random.Random(1)

    def generate_scores() -> list[float]:
        return sorted(
            (rng.randrange(1, 200_000) / 1e6 for _ in range(length)), reverse=True
        )

    return [
        (book_id, rng.sample(range(n_books), length), generate_scores())
        for book_id in range(n_books)
    ]


def test_shuffle_bytes_per_partial_score_are_bounded(spark, no_broadcast):
    user_items_df = spark.createDataFrame(
        [(book_id // 4, book_id, 1.0) for book_id in range(1000)], USER_ITEMS_SCHEMA
    )
    recs_df = recommend_from_user_items(
        user_items_df,
        spark.createDataFrame(make_random_lists(1000, 98), LISTS_SCHEMA),
        10,
        round_score,
    )
    assert len(recs_df.collect()) == 250
    assert get_shuffle_write_bytes(recs_df) < 14 * 98 * 1000


@pytest.mark.parametrize("votes_per_task", [40, 10**6])
def test_recommendations_are_exact_when_users_are_batched(spark, votes_per_task):
    rng, neighbor_lists, expected = random.Random(2), make_random_lists(20, 8), {}
    books_by_user = {
        user_id: rng.sample(range(20), rng.randint(2, 6)) for user_id in range(60)
    }
    for user_id, book_ids in books_by_user.items():
        total_scores = sum(
            (Counter(dict(zip(*neighbor_lists[book_id][1:]))) for book_id in book_ids),
            Counter(),
        )
        candidates = [
            (book_id, round(score, 6))
            for book_id, score in total_scores.items()
            if book_id not in book_ids
        ]
        expected[user_id] = sorted(
            candidates, key=lambda candidate: (-candidate[1], candidate[0])
        )[:3]
    user_items_df = spark.createDataFrame(
        [
            (user_id, book_id, 1.0)
            for user_id, book_ids in books_by_user.items()
            for book_id in book_ids
        ],
        USER_ITEMS_SCHEMA,
    )
    neighbor_lists = spark.createDataFrame(neighbor_lists, LISTS_SCHEMA)
    assert (
        collect_neighbor_lists(
            recommend_from_user_items(
                user_items_df, neighbor_lists, 3, round_score, None, votes_per_task, 1
            )
        )
        == expected
    )
