"""Test SimHash fingerprints against per-bit counting, and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfkin.llm import gray_index, queries
from shelfkin.llm.gray_index import GrayIndex, gray_rank
from shelfkin.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_simhash_components,
)
from tests.llm.corpus import (
    collect_multiset,
    label_components,
    documents,
    make_edge_case_rows,
    sample,
    shingles,
    min_id_per_label,
    with_conflicting_columns,
)
from tests.support import data_folder


def reference_simhash(text):
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def are_close(left, right):
    return (left ^ right).bit_count() <= 3


def expected_components(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    ids = [row[0] for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_id_per_label(ids, label_components(fingerprints, are_close)),
        )
    )


def make_fingerprint_chains(seed, n_chains, n_steps):
    """Generate fingerprints from random walks that flip up to five bits per step."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(n_chains):
        fingerprint = rng.getrandbits(64)
        for _ in range(n_steps):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    "distance, mask", [(0, 0), (3, 0), (6, 0), (3, 0x1111111111111111)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    monkeypatch, distance, mask
):
    monkeypatch.setattr(gray_index, "FRONTIER_ROWS", 100)
    fingerprints = make_fingerprint_chains(1, 12, 60)
    index = GrayIndex(np.array(fingerprints, np.uint64), mask)
    pair_indices = np.concatenate(
        [np.column_stack(block) for block in index.close_pairs(distance)]
    )
    expected = [
        [a, b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance and not (a ^ b) & mask
    ]
    assert sorted(np.sort(index.fingerprints[pair_indices]).tolist()) == expected


def test_splitting_skewed_buckets_preserves_components(spark, no_broadcast):
    fingerprints = make_fingerprint_chains(2, 3, 10) + [
        value << 20 for value in random.Random(3).sample(range(1 << 18), 150)
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    grouped_df = group_fingerprints(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"),
        3,
        bucket_rows=8,
    )
    assert collect_multiset(grouped_df) == Counter(
        zip(
            signed_fingerprints,
            min_id_per_label(
                signed_fingerprints, label_components(fingerprints, are_close)
            ),
        )
    )


def test_groups_edge_case_rows_and_keeps_one_per_component(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = expected_components(make_edge_case_rows())
    actual = collect_multiset(
        find_simhash_components(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual.elements()
    ) == Counter(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        zip([1, 1, None, -5, 3, 4, 6, 2**63 - 1])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_components(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    expected = expected_components(sample("documents", "doc_id", "text"))
    actual = collect_multiset(
        queries.simhash_dedup(spark, data_folder("sf0.01")),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
