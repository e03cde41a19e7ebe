"""Tests the array kernels against pure Python, and the two vote aggregation paths against each other."""

import random
import subprocess
import sys
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from shelfkin.similarity.kernels import link_tile, rank_ballots, score_tile
from shelfkin.similarity.lists import explode_lists
from shelfkin.similarity.votes import EXCLUSION_SCORE, rank_votes
from tests.support import collect_tuples

IDS = st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 4, 2**40, 2**63 - 1])
VOTE_WEIGHTS = st.sampled_from([EXCLUSION_SCORE, -2.5, 0.0, 0.25, 1.0, 3.0, 2.0**45])
BALLOTS = st.lists(st.tuples(IDS, IDS, st.dictionaries(IDS, VOTE_WEIGHTS)), max_size=30)
SPARSE_VECTORS = st.dictionaries(
    st.integers(0, 40), st.sampled_from([0.125, 0.25, 0.5]), max_size=4
)
MEMBERS = st.dictionaries(
    st.integers(-30, 30),
    st.tuples(SPARSE_VECTORS, st.booleans(), st.booleans()),
    min_size=1,
)
LONGS = pa.list_(pa.int64())
DOUBLES = pa.list_(pa.float64())


@settings(deadline=None, database=None)
@given(BALLOTS, st.integers(1, 5), st.booleans(), st.integers(1, 2), st.integers(1, 7))
def test_rank_ballots_is_independent_of_batch_size(
    ballots, k, use_sum, min_votes, batch_size
):
    ballots.sort(key=lambda ballot: ballot[0])
    rows = [
        {"id": i, "source": s, "rec_ids": list(votes), "scores": list(votes.values())}
        for i, s, votes in ballots
    ]
    schema = pa.schema(
        {"id": pa.int64(), "source": pa.int64(), "rec_ids": LONGS, "scores": DOUBLES}
    )
    batches = iter(pa.Table.from_pylist(rows, schema).to_batches(batch_size))
    ranked = rank_ballots(
        batches, k, use_sum, min_votes, skip_self=True, scale=4, offset=0.5
    )
    actual = {
        row.pop("id"): list(zip(*row.values()))
        for batch in ranked
        for row in batch.to_pylist()
    }

    votes_by_query = {query_id: defaultdict(list) for query_id, _, _ in ballots}
    for query_id, source, votes in ballots:
        for candidate, vote in votes.items():
            votes_by_query[query_id][candidate].append((vote, -source))
    expected = {}
    for query_id, candidates in votes_by_query.items():
        totals = [
            (c, (sum if use_sum else max)(v for v, _ in vs), len(vs), -max(vs)[1])
            for c, vs in candidates.items()
        ]
        eligible = [
            entry
            for entry in totals
            if entry[0] != query_id
            and entry[1] > EXCLUSION_SCORE
            and entry[2] >= min_votes
        ]
        expected[query_id] = sorted(eligible, key=lambda entry: (-entry[1], entry[0]))[
            :k
        ]
    assert actual == expected


@settings(deadline=None, database=None)
@given(MEMBERS, st.sampled_from([None, 1, 3]), st.sampled_from([0.0, 0.0625]))
def test_score_tile_returns_top_k_candidates_per_query(members, k, min_score):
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
    scored = score_tile(
        pa.Table.from_pylist(rows, pa.schema(zip(rows[0], types))), k, True, 1e6, 0.5
    ).to_pylist()
    actual = {row["id"]: set(zip(row["rec_ids"], row["scores"])) for row in scored}

    candidates = {
        i: vector for i, (vector, _, is_candidate) in members.items() if is_candidate
    }
    for query_id, (vector, is_query, _) in members.items():
        dot_products = [
            (i, sum(w * other.get(f, 0) for f, w in vector.items()))
            for i, other in candidates.items()
            if i != query_id
        ]
        eligible = [entry for entry in dot_products if entry[1] >= max(min_score, 1e-6)]
        ranked = sorted(eligible, key=lambda entry: (-entry[1], entry[0]))
        assert actual.get(query_id, set()) == set(ranked[:k] if is_query else [])


@pytest.mark.parametrize("combine", ["sum", "max"])
def test_hot_key_aggregation_matches_default_aggregation(spark, combine):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(20),
            source,
            rng.choice([0.5, 2.0]),
            rng.sample(range(30), 4),
            votes,
        )
        for source in range(400)
        for votes in [rng.choices([EXCLUSION_SCORE, *[-1.0, 0.25, 0.5] * 9], k=4)]
    ]
    schema = (
        "id long, source long, factor double, rec_ids array<long>, scores array<double>"
    )
    ballots_df = spark.createDataFrame(rows, schema)
    default_df, hot_key_df = (
        explode_lists(rank_votes(ballots_df, 5, hot_keys, combine, min_votes=2))
        for hot_keys in (None, spark.range(15))
    )
    assert collect_tuples(default_df) == collect_tuples(hot_key_df)


def test_kernels_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['shelfkin'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernels = cloudpickle.dumps((score_tile, link_tile, rank_ballots))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, check=True, timeout=60
    )
