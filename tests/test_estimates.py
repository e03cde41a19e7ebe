"""Tests that compare approximate queries with exact results."""

import numpy as np
import pytest

from shelfkin.queries import content, ratings
from tests.support import run_sql

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward"])


def rows(pdf, *columns) -> set[tuple]:
    return set(pdf[list(columns)].itertuples(index=False, name=None))


def test_approx_content_neighbors_have_exact_scores_and_include_all_strong_matches(
    spark, folders, dataset
):
    folder = folders[dataset]
    columns = ("id", "rec_id", "score")
    approx_pdf = content.content_neighbors_approx(spark, folder).toArrow().to_pandas()
    assert rows(approx_pdf, *columns) <= rows(
        run_sql("content_scores", folder).to_pandas(), *columns
    )
    strong_pdf = run_sql("content_neighbors", folder).to_pandas().query("score >= 0.1")
    assert rows(strong_pdf, "rank", *columns) <= rows(approx_pdf, "rank", *columns)


def test_approx_rating_neighbors_have_exact_distances_and_include_all_strong_matches(
    spark, folders, dataset
):
    folder = folders[dataset]
    columns = ("book_id", "rec_id", "distance")
    approx_pdf = ratings.rating_neighbors_approx(spark, folder).toArrow().to_pandas()
    related_pdf = (
        run_sql("co_rated_distances", folder).to_pandas().query("distance < 1")
    )
    assert rows(approx_pdf, *columns) <= rows(related_pdf, *columns)
    strong_pdf = (
        run_sql("rating_neighbors", folder).to_pandas().query("distance <= 0.9")
    )
    assert rows(strong_pdf, "rank", *columns) <= rows(approx_pdf, "rank", *columns)
