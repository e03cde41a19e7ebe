"""Tests for the volume of scratch data written while setting up the request stream."""

from dataclasses import replace

from shelfkin.plans.workspace import materialize, scratch_scope
from shelfkin.similarity.lists import LISTS_SCHEMA
from shelfkin.sources.tables import stream_landing
from shelfkin.streaming.recommend import serve_requests
from tests import test_content_model, test_rating_model
from tests.support import scratch_bytes
from tests.test_packing import make_random_lists


def test_saved_lists_are_not_copied(spark, tmp_path):
    neighbors_df = materialize(
        spark.createDataFrame(make_random_lists(20, 8), LISTS_SCHEMA)
    )
    models = test_content_model.fit(spark, {1: "saga"}), test_rating_model.fit(
        spark, {1: {1: 5.0}}
    )
    requests_df = stream_landing(spark, tmp_path, "rec_requests")
    with scratch_scope(spark):
        serve_requests(
            requests_df,
            *[replace(model, saved_lists=neighbors_df) for model in models],
            str(tmp_path / "answers")
        )
        assert scratch_bytes(spark) == 0
