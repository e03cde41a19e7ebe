"""Tests for the ML models: holdout accuracy on the sample tables, and valid output on edge-case or synthetic data."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfkin.learning import topics
from shelfkin.learning.clusters import Themes
from shelfkin.learning.factors import FactorModel, FactorSettings
from shelfkin.learning.synonyms import find_tag_synonyms
from shelfkin.learning.tag_regression import TagRegression
from shelfkin.operators.content_model import ContentModel
from shelfkin.operators.tfidf import SINGLE_WORDS
from shelfkin.sources.store import create_empty_df
from shelfkin.sources.tables import read_table
from tests.support import run_sql, collect_tuples

parametrize_datasets = pytest.mark.parametrize("dataset", ["sample", "awkward"])


def run(query, spark, folder) -> pd.DataFrame:
    return query(spark, folder).toArrow().to_pandas()


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    return run_sql(name, folder).to_pandas()


def split(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings_pdf = run_reference_sql("rating_cells", folder).query("rating > 0")
    seq_by_user = ratings_pdf.groupby("user_id").seq
    is_held_out = (ratings_pdf.seq == seq_by_user.transform("max")) & (
        seq_by_user.transform("size") >= 5
    )
    return ratings_pdf[~is_held_out], ratings_pdf[is_held_out]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def planted_catalog(spark):
    """Build a catalog of four genres with disjoint vocabularies. Each book also has one of its genre's two synonyms."""
    rng, rows = random.Random(1), []
    for book_id in range(400):
        genre = "abcd"[book_id % 4]
        words = [genre + suffix for suffix in rng.sample("klmnop", 5)] + [
            genre + rng.choice(["one", "two"])
        ]
        rows.append((book_id, " ".join(rng.sample(words, len(words)))))
    return spark.createDataFrame(
        [*rows, (400, ""), (401, "unique")], "id long, tags string"
    )


def test_factor_model_learns_interactions_not_explained_by_biases(spark):
    ratings_df = spark.range(3_600).selectExpr(
        "id div 60 as user_id", "id % 60 as book_id"
    )
    ratings_df = ratings_df.withColumn(
        "rating", F.expr("if(user_id % 2 = book_id % 2, 9d, 3d)")
    )
    is_test = F.pmod(F.xxhash64("user_id", "book_id"), 10) == 0
    predictions_pdf = (
        FactorModel.fit(ratings_df.filter(~is_test), FactorSettings())
        .predict(ratings_df.filter(is_test))
        .toPandas()
    )
    assert rmse(predictions_pdf.predicted - predictions_pdf.rating) < 1


def test_saved_themes_assign_new_books_to_clusters(spark, tmp_path):
    books_df = planted_catalog(spark).selectExpr(
        "id as seq", "id", "'title' as title", "tags"
    )
    themes, members_df = Themes.fit(ContentModel.fit(books_df), k=4, settled=1.0)
    themes.save(tmp_path)
    new_books_df = books_df.filter("id < 8").selectExpr(
        "id", "concat(tags, ' unheard') as tags"
    )
    assigned_df = Themes.load(spark, tmp_path).assign(new_books_df)
    assert collect_tuples(assigned_df, "id", "cluster_id") == collect_tuples(
        members_df.filter("id < 8"), "id", "cluster_id"
    )


def test_themes_fit_warns_when_not_converged(spark):
    books_df = planted_catalog(spark).selectExpr(
        "id as seq", "id", "'title' as title", "tags"
    )
    with pytest.warns(UserWarning, match="have settled"):
        Themes.fit(ContentModel.fit(books_df), k=2, max_steps=1, settled=1.1)


def test_rare_words_have_distinct_parameters_in_large_vocabulary(spark, tmp_path):
    words = ["".join(letters) for letters in product("abcdefghijklmn", repeat=4)]
    rows = [
        (book_id, book_id, "title", " ".join(words[book_id // 2 :: 1000]))
        for book_id in range(2000)
    ]
    model = ContentModel.fit(
        spark.createDataFrame(rows, "seq long, id long, title string, tags string"),
        SINGLE_WORDS,
    )
    weights_df = topics.train_topic_model(model.catalog, tmp_path, k=3, steps=1).read(
        topics.WORD_WEIGHTS
    )
    assert weights_df.count() == len(words) > 2**15
    assert (
        len(
            set(
                map(
                    str,
                    collect_tuples(
                        weights_df.filter(F.col("term").isin(words[-2:])), "weights"
                    ),
                )
            )
        )
        == 2
    )

    labels_df = spark.range(2000).selectExpr(
        "id", "if(id % 4 < 2, 9d, 1d) as mean_rating"
    )
    regression = TagRegression.fit(model, labels_df, steps=2)
    assert regression.coefficients.count() == len(words)
    high_rated, low_rated = collect_tuples(
        regression.predict(
            spark.createDataFrame(enumerate(words[-2:]), "id long, tags string")
        )
    )
    # With a penalty of 0.5, two identical books fit 4/5 of their deviation from the mean, spread over 39 words.
    assert (high_rated[2], low_rated[2]) == pytest.approx(
        (5 + 3.2 / 39**0.5, 5 - 3.2 / 39**0.5)
    )


def test_topic_model_recovers_synthetic_genres(spark, tmp_path):
    topic_model = topics.train_topic_model(
        planted_catalog(spark), tmp_path, k=12, terms_per_topic=4
    )
    topic_distributions = topic_model.read(topics.BOOK_TOPICS).collect()
    assert len(topic_distributions) == 401
    assert np.allclose([sum(row.mix) for row in topic_distributions], 1)
    dominant_topics = (
        topics.describe_book_topics(topic_model)
        .filter("rank = 1 and id < 400")
        .collect()
    )
    assert (
        np.mean(
            [
                term[0] == "abcd"[row.id % 4]
                for row in dominant_topics
                for term in row.topic_terms
            ]
        )
        >= 0.9
    )


def test_finds_interchangeable_words_as_synonyms(spark):
    synonyms_df = find_tag_synonyms(
        planted_catalog(spark), create_empty_df(spark, "id long, rec_ids array<long>")
    )
    top_synonyms = dict(
        collect_tuples(
            synonyms_df.filter("rank = 1 and n_together = 0"), "term", "synonym"
        )
    )
    assert top_synonyms == {
        genre + a: genre + b
        for genre in "abcd"
        for a, b in (("one", "two"), ("two", "one"))
    }


def test_finds_rare_synonyms_in_long_tag_lists(spark):
    rng, rows = random.Random(2), []
    common_words = ["".join(letters) for letters in product("abcdefgh", repeat=2)]
    for prefix in "wxyz":
        shared_context = rng.sample(common_words, 16)
        exclusive_context = [f"{prefix}{word}" for word in common_words[:30]]
        rows += (
            [[f"{prefix}one", *shared_context, *exclusive_context]] * 2
            + [[*shared_context, f"{prefix}two"]] * 2
            + [shared_context] * 5
        )
    rows += [rng.sample(common_words, 15) for _ in range(60)]
    catalog_df = spark.createDataFrame(
        enumerate(map(" ".join, rows)), "id long, tags string"
    )
    synonyms = collect_tuples(
        find_tag_synonyms(
            catalog_df, create_empty_df(spark, "id long, rec_ids array<long>")
        )
    )
    top_synonyms = {term: synonym for term, rank, synonym, *_ in synonyms if rank == 1}
    assert [top_synonyms[f"{prefix}one"] for prefix in "wxyz"] == [
        f"{prefix}two" for prefix in "wxyz"
    ]
    assert set(top_synonyms) == {word for row in rows for word in row}
    for term, _, synonym, _, n_together in synonyms:
        postings = [
            {book_id for book_id, row in enumerate(rows) if word in row}
            for word in (term, synonym)
        ]
        assert (
            n_together == len(postings[0] & postings[1]) <= min(map(len, postings)) / 2
        )
