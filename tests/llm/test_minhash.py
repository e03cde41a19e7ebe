"""Test MinHash estimates against exact Jaccard similarity, and near-duplicate classes against brute force."""

from collections import Counter

import pytest

from shelfkin.llm import queries
from shelfkin.llm.minhash import MinHasher, fingerprint_texts
from shelfkin.llm.minhash_classes import find_near_duplicate_classes
from shelfkin.llm.minhash_tiles import LshSettings
from tests.llm import corpus
from tests.llm.corpus import (
    replace_words,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import data_folder


def jaccard(left, right):
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if left or right
        else 1.0
    )


def expected_classes(rows):
    shingle_sets = [frozenset(shingles(row[1], 5)) for row in rows]
    ids = [row[0] for row in rows]
    labels = corpus.label_components(
        shingle_sets, lambda left, right: jaccard(left, right) >= 0.8
    )
    return Counter(
        zip(ids, corpus.min_id_per_label(ids, labels), map(labels.count, labels))
    )


def test_minhash_estimates_jaccard_similarity(spark):
    text = generate_text(1, 20_000)
    hasher = MinHasher()
    other_texts = [
        text,
        text.upper().replace(" ", "\n "),
        text[: len(text) // 2],
        text[len(text) // 5 :],
        generate_text(2, 50),
    ]
    pairs = [(text, other) for other in other_texts] + [
        (None, " "),
        ("", "a"),
        ("a b", "a c"),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "doc_id long, a string, b string"
    )
    fingerprints_df = fingerprint_texts(pairs_df, {"left": "a", "right": "b"}, hasher)
    for doc_id, estimate in fingerprints_df.select(
        "doc_id", hasher.likeness("left", "right")
    ).collect():
        expected = jaccard(*[set(shingles(side, 5)) for side in pairs[doc_id]])
        assert estimate == pytest.approx(
            expected, abs=0 if expected in (0, 1) else 0.12
        )


def test_tiles_find_edges_missed_by_pivots(spark, no_broadcast):
    base = generate_text(1, 100)
    template = generate_text(2, 150)
    chain = [
        replace_words(base, *range(5, 5 + 7 * step, 7)) for step in range(0, 13, 2)
    ]
    near_duplicates = [
        replace_words(generate_text(3, 200), position) for position in range(0, 200, 10)
    ]
    below_threshold = [f"{template} {generate_text(100 + i, 30)}" for i in range(15)]
    templated_near_duplicates = [
        replace_words(text, 170) for text in below_threshold[3:8]
    ]
    rows = list(
        enumerate(chain + near_duplicates + below_threshold + templated_near_duplicates)
    )
    classes_df = find_near_duplicate_classes(
        documents(spark, rows), LshSettings(tile_rows=4)
    )
    assert collect_multiset(classes_df.drop("digest")) == expected_classes(rows)
    assert len(collect_multiset(classes_df, "class_id")) == 17


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_assigns_classes_to_edge_case_rows(spark, rows):
    assert collect_multiset(
        find_near_duplicate_classes(
            with_conflicting_columns(documents(spark, rows))
        ).drop("digest")
    ) == expected_classes(rows)


def test_sample_classes_match_brute_force(spark):
    classes_df = find_near_duplicate_classes(
        queries.read_documents(spark, data_folder("sf0.01"))
    )
    assert collect_multiset(classes_df.drop("digest")) == expected_classes(
        corpus.sample("documents", "doc_id", "text")
    )
