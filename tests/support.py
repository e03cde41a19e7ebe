"""Shared test helpers."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfkin.plans.workspace import new_scratch_path
from shelfkin.queries.definitions import load_sql_definition
from shelfkin.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2)


def create_table_with_seq(
    spark: SparkSession, name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with `seq` set to each row's 1-based position in the list."""
    return table(spark, name, [(seq, *row) for seq, row in enumerate(rows, 1)])


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by Spark."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def run_sql(name: str, folder: str) -> pa.Table:
    """Run a query's SQL definition with DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for view in SCHEMAS:
            path = Path(folder) / f"{view}.parquet"
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(load_sql_definition(name)).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [field.type for field in scalar_fields] == [
        expected.schema.field(field.name).type for field in scalar_fields
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-10,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, (field.name, len(mismatches), mismatches[:3])


def collect_neighbor_lists(
    neighbors_df: DataFrame,
) -> dict[int, list[tuple[int, float]]]:
    """Collect neighbor lists as `{id: [(rec_id, score), ...]}`."""
    rows = neighbors_df.collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: list(zip(row.rec_ids, row.scores)) for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scratch_folder(spark: SparkSession) -> Path:
    return Path(urlparse(new_scratch_path(spark, "probe")).path).parent


def scratch_bytes(spark: SparkSession) -> int:
    """Return the total size in bytes of the intermediate tables in the current scratch scope."""
    return sum(path.stat().st_size for path in scratch_folder(spark).rglob("*.parquet"))


def get_compression_codecs(folder: Path, column: str) -> set[str]:
    """Return the compression codecs of the Parquet files under `folder` that contain `column`."""
    footers = [
        pq.read_metadata(path)
        for path in folder.rglob("*.parquet")
        if column in pq.read_schema(path).names
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_shuffle_write_bytes(collected_df: DataFrame) -> int:
    """Return the total shuffle bytes written by the plan of an already collected DataFrame."""
    total = 0
    stack = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        total += metric.get().value() if metric.isDefined() else 0
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return total
