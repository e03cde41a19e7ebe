"""Test BPE encoding against tiktoken and decoding with round trips."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfkin.llm import bpe, queries
from shelfkin.llm.bpe import Tokenizer, decode_documents, encode_documents
from shelfkin.llm.perfect_hash import PerfectHash
from shelfkin.llm.pre_tokens import SPLIT_PATTERN
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    sample,
    with_conflicting_columns,
)
from tests.support import data_folder

EDGE_CASE_FRAGMENTS = list("al'sre 1²!\n\t\x1c\x85 　é中😀") + [
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
).map("".join)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 64, 5000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = [str(i).encode() for i in range(n_keys)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(n_keys))
    assert 0 <= table.slots([b"stranger"])[0] < n_keys


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_encoding_matches_tiktoken(tokenizer, public_encoder, texts):
    for text, encoding in zip(texts, tokenizer.encode(texts), strict=True):
        assert encoding.piece_chars.tolist() == [
            len(piece) for piece in SPLIT_PATTERN.findall(text)
        ]
        assert encoding.ids.tolist() == public_encoder.encode_ordinary(text)
        assert tokenizer.decode(encoding.ids) == text.encode()


def test_block_size_and_cache_eviction_do_not_affect_encoding(
    monkeypatch, tokenizer, public_encoder
):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 7)
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 10)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(3000)
    ] + ["ab" * 20_000]
    assert [ids.tolist() for ids, *_ in tokenizer.encode(texts)] == list(
        map(public_encoder.encode_ordinary, texts)
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, tokenizer, rows):
    decoded_df = decode_documents(
        encode_documents(with_conflicting_columns(documents(spark, rows)), tokenizer),
        tokenizer,
    )
    assert collect_multiset(decoded_df) == Counter(
        (row[0], (row[1] or "").encode()) for row in rows
    )


def test_unknown_ids_decode_to_replacement_character(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, -7, 10**6])], "doc_id long, ids array<int>"
    )
    assert collect_multiset(decode_documents(encoded_df, tokenizer)) == {
        (1, b""): 1,
        (2, "�".encode() * 3): 1,
    }


def test_query_matches_tiktoken(spark, public_encoder):
    expected = Counter()
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids = public_encoder.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected[doc_id, len(ids), *digests] += 1
    assert (
        collect_multiset(queries.bpe_round_trip(spark, data_folder("sf0.01")))
        == expected
    )
