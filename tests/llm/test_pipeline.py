"""Test each stage of the corpus pipeline."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from shelfkin.plans.workspace import materialize
from tests.llm.corpus import (
    SYLLABLES,
    replace_words,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def staged(spark, df):
    stage_outputs = []
    for _, stage in STAGES:
        df = materialize(stage(spark, df, ""))
        stage_outputs.append(df)
    return stage_outputs


def test_each_stage_drops_its_target_rows_and_keeps_clean_documents(
    spark, tmp_path, public_encoder, no_broadcast
):
    languages = list(SYLLABLES) * 10
    clean_rows = [
        (n, generate_text(n, 2000, lang), lang, "ab"[n % 2])
        for n, lang in enumerate(languages)
    ]
    bad_rows = [
        (100, "404 404", "aa", "a"),
        (101, clean_rows[0][1].replace(" ", "\n"), "aa", "b"),
        (102, replace_words(clean_rows[1][1], 0), "bb", "a"),
    ]
    docs_df = documents(spark, clean_rows + bad_rows)
    language_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, tokens_df = (
        staged(spark, docs_df)
    )
    for n_dropped, stage_df in enumerate(
        [language_filtered_df, exact_deduped_df, near_deduped_df], 1
    ):
        assert collect_multiset(stage_df) == Counter(clean_rows + bad_rows[n_dropped:])
    assert set(collect_multiset(mixed_df)) <= set(clean_rows)
    assert collect_multiset(mixed_df, "source") == {("a",): 10, ("b",): 20}
    expected_tokens = Counter(
        (row[0], *public_encoder.encode_ordinary(row[1]))
        for row in collect_multiset(mixed_df).elements()
    )
    assert (
        Counter((row.doc_id, *row.ids) for row in tokens_df.collect())
        == expected_tokens
    )

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(run(spark, str(tmp_path)).drop("ids")) == collect_multiset(
        tokens_df.drop("ids")
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    *filtered_dfs, tokens_df = staged(spark, docs_df)
    assert [stage_df.dtypes for stage_df in filtered_dfs] == [docs_df.dtypes] * 4
    assert collect_multiset(tokens_df, "doc_id") == collect_multiset(
        filtered_dfs[-1], "doc_id"
    )
    assert tokens_df.isEmpty() == (not rows)
