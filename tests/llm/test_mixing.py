"""Test source mixing against hand-computed targets and check the invariants of pivotal sampling."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfkin.llm import queries
from shelfkin.llm.mixing import (
    SourceMixture,
    cycling_weights,
    named_weights,
    run_pivotal_sampling,
)
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_multiset,
    documents,
    make_edge_case_rows,
    sample,
    with_conflicting_columns,
)
from tests.support import data_folder


def assert_targets_met(plan):
    """Assert that each source meets its target within rounding tolerance, and return the targets by source."""
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        sampled_size = sum(row.copies * row.size for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in rows
            if row.size
        )
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_pivotal_sampling_preserves_total_and_expected_values():
    sizes = [900, 40, 40, 7, 3, 1]
    fractions = [0.3, 0.9, 0.5, 0.25, 0.6, 0.1]
    draws = np.random.default_rng(1).random((20_000, len(sizes))).tolist()
    rounded = np.array([run_pivotal_sampling(sizes, fractions, row) for row in draws])
    np.testing.assert_allclose(rounded @ sizes, np.dot(sizes, fractions))
    np.testing.assert_allclose(rounded.mean(axis=0), fractions, atol=0.012)
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 600, "a": 70, "é": 10, None: 320}
    rows = [
        (n, "w " * (size // 10), None, source)
        for source, size in sizes.items()
        for n in range(10)
    ]
    plan = (
        SourceMixture(documents(spark, rows), cycling_weights([1, 2, 3]))
        .plan()
        .collect()
    )
    assert assert_targets_met(plan) == pytest.approx(
        {"B": 380, "a": 210, "é": 30, None: 380}
    )
    plan = (
        SourceMixture(documents(spark, rows), named_weights({"a": 1, None: 4}), scale=5)
        .plan()
        .collect()
    )
    assert assert_targets_met(plan) == {"B": 0, "a": 210, "é": 0, None: 960}


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, no_broadcast):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 40), None, rng.choice("aaabc")) for n in range(400)
    ]
    plans = [
        SourceMixture(
            documents(spark, rows, n_partitions), cycling_weights([1, 2, 3]), fan_in=7
        ).plan()
        for n_partitions in (1, 5)
    ]
    assert_targets_met(plans[0].collect())
    assert collect_multiset(plans[0]) == collect_multiset(plans[1])


def test_sampled_documents_match_plan_for_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(9, "same row", None, "copies")] * 50
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixture = SourceMixture(docs_df, cycling_weights([1, 2, 3]), scale=0.01)
    plan = mixture.plan().collect()
    assert_targets_met(plan)
    sizes = Counter((row[0], len(WORD_PATTERN.findall(row[1] or ""))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    assert mixture.documents().columns == docs_df.columns
    expected_copies = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert collect_multiset(mixture.documents(), "doc_id", "source") == expected_copies


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mixture(spark, rows):
    mixture = SourceMixture(documents(spark, rows), cycling_weights([1]))
    assert collect_multiset(mixture.plan(), "doc_id", "target", "copies") == {
        (row[0], 0.0, 0): 1 for row in rows
    }
    assert mixture.documents().isEmpty()


def test_query_allocates_total_word_count_by_weight(spark):
    result_df = queries.source_mix(spark, data_folder("sf0.01"))
    sizes = {
        doc_id: len(WORD_PATTERN.findall(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    }
    assert collect_multiset(
        result_df.filter("taken = copies * size"), "doc_id", "size"
    ) == Counter(sizes.items())
    targets = [
        target for _, target in sorted(assert_targets_met(result_df.collect()).items())
    ]
    weights = np.arange(len(targets)) % 3 + 1
    np.testing.assert_allclose(targets, sum(sizes.values()) * weights / weights.sum())
