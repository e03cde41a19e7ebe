"""Tests for decoding and merging messages. All frames, including the malformed ones, are synthetic."""

import pytest

from shelfkin.analytics.history import RatingConflictError, find_rating_conflicts
from shelfkin.operators.catalog import clean_catalog
from shelfkin.operators.messages import (
    to_catalog_rows,
    decode_frames,
    get_valid_messages,
    to_rating_rows,
)
from shelfkin.operators.ratings import rating_cells
from tests.datasets import make_frame
from tests.support import timestamp_at, create_table_with_seq, table, collect_tuples


def make_frames_df(spark, queue, bodies):
    return table(
        spark,
        "broker_frames",
        [make_frame(seq, queue, body) for seq, body in enumerate(bodies)],
    )


def test_decode_frames_parses_body_or_reports_failure_reason(spark):
    cases = {
        ' E {b="x,y", a=\xa01 }tail}': ("ok", " E ", [("a", "1"), ("b", '"x,y"')]),
        "{a=2, a =1, A=3}": ("ok", "", [("A", "3"), ("a", "1")]),
        'E{tags="a, b"}': ("bad_field", None, None),
        "E{name=a=b}": ("bad_field", None, None),
        "E{}": ("bad_field", None, None),
        "E{element=12": ("bad_braces", None, None),
        "}E{a=1}": ("bad_braces", None, None),
        None: ("bad_braces", None, None),
    }
    decoded = collect_tuples(
        decode_frames(make_frames_df(spark, "element", cases)),
        "seq",
        "outcome",
        "title",
        "fields",
    )
    assert [row[1:] for row in decoded] == list(cases.values())


def test_queue_determines_row_type_and_missing_fields_are_null(spark):
    bodies = [
        'A{element=1.0, name=null, tagsString=""a,b", userId=+7, weight=1e1, status=x}'
    ]
    bodies += ["E{Element=1, weight=6d}"]
    book_messages_df, rating_messages_df = (
        get_valid_messages(make_frames_df(spark, queue, bodies))
        for queue in ("element", "activities")
    )
    assert collect_tuples(to_catalog_rows(book_messages_df)) == [
        (0, 1, "null", "a,b"),
        (1, None, None, None),
    ]
    assert collect_tuples(to_rating_rows(rating_messages_df)) == [
        (0, 1, 7, 10.0, None),
        (1, None, None, None, None),
    ]
    assert to_rating_rows(book_messages_df).isEmpty()


def test_strict_mode_raises_only_on_conflicting_ratings(spark):
    stored_df = create_table_with_seq(
        spark,
        "ratings",
        [(1, 1, 5.0, "reading"), (1, 1, 5.0, "finished"), (1, 1, 0.0, None)],
    )
    assert find_rating_conflicts(stored_df, stored_df, strict=True).isEmpty()
    with pytest.raises(RatingConflictError):
        find_rating_conflicts(
            stored_df,
            create_table_with_seq(spark, "ratings", [(1, 1, None, None)]),
            strict=True,
        )
