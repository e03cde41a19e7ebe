"""Tests that terms found in only one book skip the tag regression's iterative joins but still contribute to the fit."""

import numpy as np

from shelfkin.learning import tag_regression
from shelfkin.plans.skew import lookup
from tests.test_content_model import fit
from tests.test_theme_terms import TEXTS


def test_regression_joins_only_shared_terms_but_fits_all_coefficients(
    spark, monkeypatch
):
    model = fit(spark, TEXTS)
    lookup_row_counts = set()

    def spy_lookup(df, lookup_df, *args, **kwargs):
        lookup_row_counts.add(lookup_df.count())
        return lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(tag_regression, "lookup", spy_lookup)
    labels_df = spark.createDataFrame(
        [(1, 9.0), (2, 4.0), (4, 2.0)], "id long, mean_rating double"
    )
    regression = tag_regression.TagRegression.fit(model, labels_df, steps=3)
    assert lookup_row_counts == {4}
    weights_pdf = model.weights.filter("id in (1, 2, 4)").toPandas()
    matrix = (
        weights_pdf.pivot(index="id", columns="feature", values="weight")
        .fillna(0)
        .to_numpy()
    )
    expected = matrix.T @ np.linalg.solve(
        matrix @ matrix.T + 0.5 * np.eye(3), [4.0, -1.0, -3.0]
    )
    assert np.allclose(
        [
            row.coefficient
            for row in regression.coefficients.orderBy("feature").collect()
        ],
        expected,
    )
