"""Helpers for applying Python functions to size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfkin.llm.workers import distribute_library

SLICE_BYTES = 1 << 20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively split batches in half until each holds at most `max_bytes` bytes or a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches_by_size(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Distribute this library to the executors, then apply `func` with `mapInArrow`."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_columns(
    df: DataFrame,
    passthrough_cols: Sequence[str | Column],
    input_cols: Sequence[str | Column],
    schema: str,
    func: Callable[..., Iterable[tuple]],
) -> DataFrame:
    """Return `passthrough_cols`, followed by the computed columns declared in `schema`.

    For each batch, `func` receives one list of values per entry of `input_cols` and must produce one tuple per row.
    """
    new_fields = StructType.fromDDL(schema).fields
    output_schema = StructType(df.select(*passthrough_cols).schema.fields + new_fields)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    n_passthrough = len(output_schema) - len(new_fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            results = func(
                *[column.to_pylist() for column in batch.columns[n_passthrough:]]
            )
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*results), arrow_types)
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n_passthrough] + arrays, output_schema.names
            )

    input_df = df.select(*passthrough_cols, *input_cols)
    return map_batches(
        input_df.toDF(*[f"c{index}" for index in range(len(input_df.columns))]),
        process_batches,
        output_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: StructType | str,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Apply `func` to Arrow tables of complete groups, batching many small groups into each call.

    `df` must be partitioned by `keys`, which must be non-null integer columns. The caller is responsible for
    bounding the size of each group.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches, keys):
            yield from func(table)

    return map_batches(df.sortWithinPartitions(*keys), process_batches, schema)


def find_group_bounds(table: pa.Table, keys: Sequence[str]) -> list[int]:
    """Return the start offset of each run of equal `keys`, followed by the total row count."""
    key_changed = np.logical_or.reduce(
        [np.diff(table[key].to_numpy()) != 0 for key in keys]
    )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), table.num_rows]


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_group_start = find_group_bounds(table, keys)[-2]
        if last_group_start:
            yield table.slice(0, last_group_start)
        buffered = table.slice(last_group_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
