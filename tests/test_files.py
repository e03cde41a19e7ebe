"""Tests for reading, merging and writing semicolon-delimited files. The malformed lines are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfkin.jobs.deliveries import (
    Delivery,
    audit_lines,
    export_files,
    export_ratings_by_user,
    merge_delivery,
)
from shelfkin.operators.ratings import rating_cells
from shelfkin.sources.delimited import CATALOG_LAYOUT, RATINGS_LAYOUT, read_lines
from shelfkin.sources.store import Snapshot
from shelfkin.sources.tables import read_table
from tests.datasets import write_tables
from tests.support import create_table_with_seq, table, collect_tuples


def write_input_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_parses_columns_by_position_and_rejects_malformed_lines(spark, tmp_path):
    first_file_text = '\ufefftags;id;title\r\n1;"Emma; a ""novel""";x\r\n \t\r\n7;Short\r\n8;"open;x\r\n9;a;b;\r\n'
    folder = write_input_files(
        tmp_path / "in",
        {
            "b.csv": "header\n12.0;NA; y \nx;a\\;b",
            "a +1%.csv": first_file_text,
            "c.csv": "",
        },
    )
    delivery = Delivery.from_folder(spark, folder, CATALOG_LAYOUT)
    expected = [
        (2, 1, 'Emma; a "novel"', "x"),
        (4, 7, "Short", None),
        (8, 12, None, " y "),
        (9, None, "a\\", "b"),
    ]
    assert collect_tuples(delivery.rows) == expected
    rejected = collect_tuples(delivery.rejected, "file_name", "line_no", "reason")
    assert rejected == [("a +1%.csv", 5, "bad_quoting"), ("a +1%.csv", 6, "too_long")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    text = "".join(f"{n}\n" for n in range(1, 3_001))
    folder = write_input_files(tmp_path / "in", {"a.csv": text, "b.csv": text})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        lines = collect_tuples(read_lines(spark, folder), "seq", "line_no", "raw_line")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [
        (seq + 1, seq % 3_000 + 1, str(seq % 3_000 + 1)) for seq in range(6_000)
    ]


def test_very_long_line_is_not_truncated(spark):
    lines_df = table(
        spark,
        "book_lines",
        [(1, "a", 2, '1;t;"' + 'x"";' * 200_000 + '"'), (2, "a", 3, '"a";' * 200_000)],
    )
    assert collect_tuples(
        Delivery.from_lines(lines_df, CATALOG_LAYOUT).rows, "tags"
    ) == [('x";' * 200_000,)]


def test_audit_quarantine_row_count_matches_rejected_count(spark, folders, tmp_path):
    line_dfs = [
        read_table(spark, folders["awkward"], name)
        for name in ("book_lines", "rating_lines")
    ]
    (n_rejected,) = (
        audit_lines(*line_dfs, tmp_path)
        .selectExpr("sum(n_bad_quoting + n_too_long)")
        .first()
    )
    assert (
        Snapshot.open(spark, tmp_path).read("quarantine").dropna().count()
        == n_rejected
        > 0
    )


def test_export_writes_headers_and_preserves_order_and_text(
    spark, tmp_path, no_broadcast
):
    texts = [
        " a ",
        "\ttab",
        "b;c",
        '"q"',
        'mid"dle',
        "x\ny",
        "x\r\ny",
        "x\r",
        "\\",
        '\\"',
        "#",
        "Ёж 📚",
        "\0",
        "\ufeff",
    ]
    texts += ['a\0"b', '""', '"\0;']
    rows = [
        (-n, texts[n % len(texts)], texts[n // len(texts)])
        for n in range(len(texts) ** 2)
    ]
    path = export_files(
        create_table_with_seq(spark, "books", rows).repartition(5),
        CATALOG_LAYOUT,
        tmp_path,
    )
    written_rows = []
    part_files = sorted(Path(path).glob("*.csv"))
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, delimiter=";")
        assert header == ["id", "title", "tags"]
        written_rows += [
            (int(book_id), title, tags) for book_id, title, tags in records
        ]
    assert len(part_files) > 1
    assert written_rows == rows
    assert [
        row[1:]
        for row in collect_tuples(
            Delivery.from_folder(spark, tmp_path, CATALOG_LAYOUT).rows
        )
    ] == rows


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    old_df, new_df = (
        create_table_with_seq(spark, "ratings", [(book_id, 1, 0.1 + 0.2, None)])
        for book_id in (1, 2)
    )
    export_files(old_df, RATINGS_LAYOUT, tmp_path)
    with pytest.raises(Exception, match="disk full"):
        export_files(
            new_df.withColumn("status", F.raise_error("disk full").cast("string")),
            RATINGS_LAYOUT,
            tmp_path,
        )
    assert collect_tuples(
        Delivery.from_folder(spark, tmp_path, RATINGS_LAYOUT).rows
    ) == collect_tuples(old_df)
    export_files(new_df, RATINGS_LAYOUT, tmp_path)
    assert collect_tuples(
        Delivery.from_folder(spark, tmp_path, RATINGS_LAYOUT).rows
    ) == collect_tuples(new_df)


def test_merge_appends_new_rows_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"ratings": [(50, 1, 1, 8.0, None), (60, 1, 1, 3.0, None)]}
    )
    delivery = Delivery.from_folder(
        spark,
        write_input_files(tmp_path / "in", {"a.csv": "header\n2;1;4\n1;1;8\n"}),
        RATINGS_LAYOUT,
    )
    first_run_df = merge_delivery(delivery, data_dir)
    second_run_df = merge_delivery(delivery, data_dir)
    columns = ("seq", "book_id", "rating")
    assert (
        collect_tuples(first_run_df, *columns)
        == collect_tuples(second_run_df, *columns)
        == [(50, 1, 8.0), (60, 1, 3.0), (61, 2, 4.0)]
    )
    assert collect_tuples(rating_cells(second_run_df), "book_id", "rating") == [
        (1, 3.0),
        (2, 4.0),
    ]
    assert second_run_df.filter("n_stored = 0").isEmpty()


def test_exported_ratings_are_sorted_by_position_across_part_files(
    spark, folders, tmp_path, no_broadcast
):
    n_rows = export_ratings_by_user(
        read_table(spark, folders["awkward"], "ratings"), tmp_path
    ).count()
    part_files = sorted(tmp_path.glob("ratings_by_user/*/*.parquet"))
    assert len(part_files) > 1
    assert [
        position
        for part_file in part_files
        for position in pq.read_table(part_file)["position"].to_pylist()
    ] == list(range(1, n_rows + 1))
