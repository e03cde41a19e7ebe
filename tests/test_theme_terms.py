"""Tests that terms found in only one book skip theme clustering's iterative joins but still contribute to the centroids."""

import numpy as np

from shelfkin.learning import clusters
from shelfkin.plans.skew import lookup
from tests.test_content_model import fit

TEXTS = {
    1: "space opera war",
    2: "space opera",
    3: "love story war",
    4: "lonely words",
    5: "",
}


def test_clustering_joins_only_shared_terms_but_centroids_include_all_terms(
    spark, monkeypatch
):
    model = fit(spark, TEXTS)
    lookup_row_counts = set()

    def spy_lookup(df, lookup_df, *args, **kwargs):
        lookup_row_counts.add(lookup_df.count())
        return lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(clusters, "lookup", spy_lookup)
    themes, assignments_df = clusters.Themes.fit(model, k=2)
    assert lookup_row_counts == {4}
    centroids = dict(themes.centres.collect())
    cluster_by_book = {row.id: row.cluster_id for row in assignments_df.collect()}
    sums = {feature: np.zeros(2) for feature in centroids}
    for row in model.weights.collect():
        sums[row.feature][cluster_by_book[row.id]] += row.weight
    sums = np.array(list(sums.values()))
    assert np.allclose(
        list(centroids.values()),
        sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-300),
    )
