"""Tests that incremental token counts match a full re-encode of the edited text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfkin.llm import token_counts
from shelfkin.llm.token_counts import SegmentTree, apply_edits, count_tokens
from shelfkin.plans.workspace import materialize
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PIECES = list("al'sre 1!\né😀") + ["  ", " the", "'l"]


@pytest.mark.parametrize("leaf_pieces", [1, 2, 16])
def test_segment_tree_counts_stay_correct_after_random_edits(
    monkeypatch, tokenizer, public_encoder, leaf_pieces
):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", leaf_pieces)
    monkeypatch.setattr(token_counts, "MAX_LEAF_PIECES", 2 * leaf_pieces)
    rng = random.Random(leaf_pieces)
    for _ in range(60):
        text = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 5, 150])))
        tree = SegmentTree.of(*tokenizer.encode([text]))
        for _ in range(40):
            start = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=6)])
            end = min(start + rng.choice([0, 0, 1, 2, 10, 200]), len(text))
            replacement = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 1, 3, 90])))
            expected = text[:start] + replacement + text[end:]
            text, _ = tree.edit(text, start, end, replacement, tokenizer)
            assert (text, tree.chars[1]) == (expected, len(expected))
            assert tree.n_tokens == len(public_encoder.encode_ordinary(text))


def test_apply_edits_reencodes_only_small_part_of_long_text(
    spark, tokenizer, public_encoder, no_broadcast
):
    long_text = generate_text(1, 50_000)
    counts_df = materialize(
        count_tokens(
            documents(spark, [(1, long_text), (2, "it is"), (3, "stays"), (4, None)]),
            tokenizer,
        )
    )
    edits = [
        (1, 2, 0, 0, "Start "),
        (1, 1, 200_001, 200_050, None),
        (2, 1, 2, 4, "'"),
        (2, 2, None, 1, "skipped"),
        (2, 3, 99, -4, " fine"),
        (4, 1, -3, 8, "new"),
        (None, 1, 0, 0, "ignored"),
        (77, 1, 0, 0, "ignored"),
    ]
    edits_df = spark.createDataFrame(
        edits, "doc_id int, seq int, start int, end int, replacement string"
    )
    expected_texts = {
        1: f"Start {long_text[:200_001]}{long_text[200_050:]}",
        2: "it's fine",
        3: "stays",
        4: "new",
    }
    updated_df = apply_edits(counts_df, edits_df, tokenizer)
    assert collect_multiset(updated_df, "doc_id", "text", "n_tokens") == {
        (doc_id, text, len(public_encoder.encode_ordinary(text))): 1
        for doc_id, text in expected_texts.items()
    }
    assert updated_df.agg(F.sum("n_reencoded_chars")).first()[0] < 1000


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_count_tokens_handles_edge_cases_and_empty_input(
    spark, tokenizer, public_encoder, rows
):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    expected = Counter(
        (row[0], len(public_encoder.encode_ordinary(row[1] or ""))) for row in rows
    )
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == expected
