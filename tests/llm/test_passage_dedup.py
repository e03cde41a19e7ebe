"""Test passage deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfkin.llm import queries
from shelfkin.llm.passage_dedup import dedup_passages
from shelfkin.llm.sparse_suffixes import Minimisers
from shelfkin.llm.words import hash_word_ngrams, hash_words
from shelfkin.plans.skew import lookup
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import data_folder


def expected_duplicate_word_offsets(rows, min_words):
    """Return (repeated, removed) word offsets per document: words in windows shared with any other document, and with an earlier one."""
    occurrences_by_window = defaultdict(list)
    offsets_by_doc = {doc_id: (set(), set()) for doc_id, _ in rows}
    for doc_id, text in sorted(rows):
        words = WORD_PATTERN.findall(text)
        word_offsets = [word.start() for word in WORD_PATTERN.finditer(text)]
        for window_start in range(len(words) - min_words + 1):
            occurrences_by_window[
                " ".join(words[window_start : window_start + min_words])
            ].append((doc_id, word_offsets, window_start))
    for occurrences in occurrences_by_window.values():
        for doc_id, word_offsets, window_start in (
            occurrences if occurrences[0][0] != occurrences[-1][0] else ()
        ):
            for marked_offsets in offsets_by_doc[doc_id][
                : 1 if doc_id == occurrences[0][0] else 2
            ]:
                marked_offsets.update(
                    word_offsets[window_start : window_start + min_words]
                )
    return offsets_by_doc


def assert_matches_reference(result_df, rows, min_words):
    expected = expected_duplicate_word_offsets(rows, min_words)
    texts = dict(rows)
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        text, (repeated, removed) = texts[row.doc_id], expected[row.doc_id]
        for spans, offsets in ((row.repeated, repeated), (row.removed, removed)):
            assert {
                word.start()
                for span in spans
                for word in WORD_PATTERN.finditer(text, *span)
            } == offsets
        assert (row.repeated_words, row.removed_words) == (len(repeated), len(removed))
        assert WORD_PATTERN.findall(row.text) == [
            word[0]
            for word in WORD_PATTERN.finditer(text)
            if word.start() not in removed
        ]


@pytest.mark.parametrize("n_words", [0, 15, 49, 50, 51, 3000])
def test_each_window_selects_its_minimum_ngram_hash(n_words):
    word_hashes = hash_words(generate_text(1, n_words).encode())
    anchors = Minimisers().anchors(word_hashes)
    ngram_hashes = hash_word_ngrams(word_hashes, 16)
    selected_positions = np.repeat(
        anchors.positions, anchors.lasts - anchors.firsts + 1
    )
    assert selected_positions.tolist() == [
        start + ngram_hashes[start : start + 35].argmin()
        for start in range(n_words - 49)
    ]
    assert len(anchors.positions) <= n_words / 12


@pytest.mark.parametrize("suffixes_per_anchor", [10_000, 12])
def test_overlapping_duplicates_match_reference_with_and_without_skewed_anchors(
    spark, no_broadcast, suffixes_per_anchor
):
    rng = random.Random(1)
    words = ["a ", "é ", "cc\n", "a\t "]
    rows = [
        (doc_id, "".join(rng.choices(words, k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    rows += [(100, "x " * 40), (101, "x " * 9), (102, "y z " * 30)]
    assert_matches_reference(
        dedup_passages(documents(spark, rows), Minimisers(8, 3), suffixes_per_anchor),
        rows,
        8,
    )


def test_minimum_passage_length_is_fifty_words(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    rows = [
        (3, f"one {at_threshold} two {below_threshold}"),
        (2, f"{below_threshold} three {at_threshold}"),
        (1, f"{generate_text(3, 80)} {generate_text(3, 80)}"),
    ]
    assert collect_multiset(
        dedup_passages(documents(spark, rows)), "doc_id", "text", "repeated_words"
    ) == {
        (3, f"one  two {below_threshold}", 50): 1,
        (*rows[1], 50): 1,
        (*rows[2], 0): 1,
    }


def test_returns_one_row_per_edge_case_row(spark):
    actual = collect_multiset(
        dedup_passages(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        ),
        "doc_id",
        "repeated_words",
        "removed_words",
    )
    with_duplicates = [(1, 120, 0)] * 3 + [
        (None, 120, 120),
        (4, 29_982, 0),
        (5, 29_982, 29_982),
    ]
    without_duplicates = [
        (doc_id, 0, 0) for doc_id in (1, None, None, None, -5, 2, 3, 6, 2**63 - 1)
    ]
    assert actual == Counter(with_duplicates + without_duplicates)
    assert dedup_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    assert_matches_reference(
        queries.passage_dedup(spark, data_folder("sf0.01")),
        sample("documents", "doc_id", "text"),
        50,
    )


def test_heavily_duplicated_passage_is_not_joined_per_window(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(df, *args, **kwargs):
        joined_df = lookup(df, *args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("shelfkin.llm.passage_dedup.lookup", lookup_spy)
    rows = [(doc_id, generate_text(1, 200)) for doc_id in range(40)]
    assert_matches_reference(
        dedup_passages(documents(spark, rows), suffixes_per_anchor=4), rows, 50
    )
    assert max(join_row_counts) < 40 * 151 / 5
