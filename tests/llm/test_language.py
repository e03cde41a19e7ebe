"""Test language identification accuracy on held-out data and its handling of edge cases."""

import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfkin.llm import queries
from shelfkin.llm.language import (
    LanguageModel,
    build_codebook,
    filter_by_language,
    hash_ngrams,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import data_folder


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        examples_per_language=10,
    )


def collect_predictions(spark, model, texts):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.prediction(spark)
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.mark.parametrize(
    "n_languages, least_distance", [(2, 1), (4, 4), (6, 16), (12, 13), (100, 19)]
)
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(
    n_languages, least_distance
):
    codebook = build_codebook(n_languages)
    assert (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= least_distance
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_single_bit_errors_and_flags_ties():
    codebook = build_codebook(4)
    model = LanguageModel(
        ("a", "b", "c", "d"), codebook, np.zeros((1, 7)), np.ones(codebook.shape)
    )
    for error_mask in np.eye(7):
        assert model.decode(5.0 * codebook[2] * (1 - 2 * error_mask), 0.2)[::2] == (
            "c",
            False,
        )
    assert model.decode(5.0 * (codebook[1] + codebook[3]), 0.2)[1:] == (
        pytest.approx(0.5),
        True,
    )


def test_hashes_each_ngram_of_long_text_once():
    text = generate_text(1, 20_000)
    assert sum(map(len, hash_ngrams(text.encode()))) == sum(
        len(text) + 3 - length for length in (1, 2, 3, 4)
    )


def test_prediction_uses_full_text(spark, model):
    texts = [
        f"{generate_text(90, 5_000)} {generate_text(91, 20_000, 'cc')}",
        generate_text(92, 3, "bb").upper(),
        "中文",
        None,
        "",
        "12 ² !",
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [row[::2] for row in predictions[:2]] == [("cc", False), ("bb", False)]
    assert predictions[2][0] in SYLLABLES and predictions[2][2]
    assert predictions[3:] == [("und", 0.0, False)] * 3


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [row for row in make_edge_case_rows() if row[0] != 6])
    )
    assert filter_by_language(docs_df, model).columns == docs_df.columns
    assert collect_multiset(filter_by_language(docs_df, model), "doc_id") == Counter(
        zip([1, 1, 1, 1, None, None, 4, 5, 2**63 - 1])
    )
    assert collect_multiset(
        filter_by_language(docs_df, model, ["bb"]), "doc_id"
    ) == Counter(zip([4, 5]))


@pytest.mark.parametrize(
    "rows, expected",
    [([], "und"), ([(1, "ka", None)], "und"), ([(1, "ka", "aa")], "aa")],
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    model = LanguageModel.fit(documents(spark, rows))
    assert [
        prediction[0]
        for prediction in collect_predictions(spark, model, ["word", None])
    ] == [expected, "und"]
    assert collect_multiset(
        filter_by_language(documents(spark, [(1, "word"), (2, "3"), (3, None)]), model),
        "doc_id",
    ) == {(1,): 1}


def test_distinguishes_many_languages_with_same_alphabet(spark):
    rng = random.Random(1)
    syllables = [
        ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(25)]
        for _ in range(14)
    ]

    def generate_rows(rows_per_language):
        for lang_index, lang_syllables in (
            list(enumerate(syllables)) * rows_per_language
        ):
            yield 0, " ".join(
                "".join(rng.choices(lang_syllables, k=3)) for _ in range(30)
            ), f"l{lang_index}"

    model = LanguageModel.fit(documents(spark, list(generate_rows(20))))
    held_out = list(generate_rows(5))
    predictions = collect_predictions(spark, model, [row[1] for row in held_out])
    assert [row[0] for row in predictions] == [row[2] for row in held_out]


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(sample("documents", "doc_id", "lang"))
    rows = queries.language_id(spark, data_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
