"""Test exact deduplication against a reference that groups by content."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfkin.llm import queries
from shelfkin.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    sha256,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    min_id_per_label,
    with_conflicting_columns,
)
from tests.support import data_folder, get_executed_plan


def colliding_digest(content):
    return F.length(content) % 2


def expected_groups(rows):
    contents = [re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows]
    result, kept_contents = [], set()
    for row, content, keep_id in zip(
        rows, contents, min_id_per_label([row[0] for row in rows], contents)
    ):
        is_kept = row[0] == keep_id and content not in kept_contents
        kept_contents |= {content} if is_kept else set()
        result.append((row[0], keep_id, contents.count(content), is_kept))
    return result


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_groups_edge_case_rows_by_content_despite_hash_collisions(spark, digest):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = expected_groups(make_edge_case_rows())
    assert collect_multiset(
        find_duplicate_groups(docs_df, 2, digest).drop("digest")
    ) == Counter(expected)
    deduped_df = drop_exact_duplicates(docs_df, 2, digest)
    assert deduped_df.columns == docs_df.columns
    rows = collect_multiset(deduped_df, "doc_id", "text", "lang", "source")
    assert set(rows) <= set(make_edge_case_rows())
    assert Counter(row[0] for row in rows.elements()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_collapses_only_ascii_whitespace_without_trimming(spark):
    texts = ["a b", "a\t\r\n\x0b\x0c b", "a  b", " a b", "a b\n", "a b", "A b"]
    groups_df = find_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert [
        keep_id
        for _, keep_id in sorted(collect_multiset(groups_df, "doc_id", "keep_id"))
    ] == [0, 0, 0, 3, 4, 5, 6]


def test_keeps_one_row_from_large_duplicate_group(spark, no_broadcast):
    doc_id = F.when(F.col("id") < 25_000, 7).otherwise(F.col("id"))
    docs_df = spark.range(25_010, numPartitions=5).select(
        doc_id.alias("doc_id"), F.lit("same").alias("text")
    )
    assert collect_multiset(
        find_duplicate_groups(docs_df), "keep_id", "group_size", "kept"
    ) == {
        (7, 25_010, True): 1,
        (7, 25_010, False): 25_009,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    result_df = queries.exact_dedup(spark, data_dir)
    assert collect_multiset(result_df) == Counter(expected)
    deduped_df = drop_exact_duplicates(queries.read_documents(spark, data_dir))
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(result_df) + get_executed_plan(deduped_df),
    )
