"""Lag, lead and running counts over a global ordering that is too large for a single window partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32


def to_sort_key(number: Column) -> Column:
    """Encode an integer as a fixed-width string whose lexicographic order matches the numeric order."""
    return F.lpad(F.hex(number.bitwiseXOR(F.lit(-(2**63)))), 16, "0")


def with_adjacent_rows(
    df: DataFrame,
    key_col: str,
    columns: Sequence[str],
    keys_df: DataFrame | None = None,
    cyclic: bool = False,
) -> DataFrame:
    """Add `previous` and `next` structs with the `columns` of adjacent rows, ordered by the string column `key_col`.

    Keys must not be null. Ties are broken by a hash of `columns`. The first and last rows get null for the missing
    neighbor, or wrap around if `cyclic`. `keys_df` can supply the same keys from a table that is cheaper to scan.

    Rows are shuffled once, into range partitions of similar size. The first and last rows of each range are replicated
    to the adjacent ranges, so the result does not depend on the partition boundaries.
    """
    lower_bounds, upper_bounds = _compute_range_bounds(
        (df if keys_df is None else keys_df).select(key_col), key_col
    )
    n_ranges = max(len(lower_bounds), 1)
    source_range = F.col("_home")
    is_first, is_last = (
        F.col(key_col) == F.get(_string_array_literal(bounds), source_range)
        for bounds in (lower_bounds, upper_bounds)
    )
    range_offsets = F.array_compact(
        F.array(F.lit(0), F.when(is_first, -1), F.when(is_last, 1))
    )
    replicated = df.withColumn(
        "_home", _find_range_index(F.col(key_col), lower_bounds)
    ).withColumn("_step", F.explode(range_offsets))
    target_range = source_range + F.col("_step")
    if not cyclic:
        replicated = replicated.filter(target_range.between(0, n_ranges - 1))
    partitioned = replicated.withColumn(
        "_range", F.pmod(target_range, F.lit(n_ranges))
    ).repartitionById(n_ranges, "_range")

    window = Window.partitionBy("_range").orderBy(
        F.desc("_step"), key_col, F.xxhash64(*columns)
    )
    values = F.struct(*columns)
    with_neighbors = partitioned.withColumns(
        {"previous": F.lag(values).over(window), "next": F.lead(values).over(window)}
    )
    return with_neighbors.filter("_step = 0").select(*df.columns, "previous", "next")


def with_running_count(
    df: DataFrame, key_col: str, flag_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the running count of rows where `flag_col` is true, ordered by `key_col`.

    `key_col` must be a unique string column. `df` is scanned several times, so it should be materialized.
    """
    lower_bounds, _ = _compute_range_bounds(df.select(key_col), key_col)
    with_range = df.withColumn(
        "_range", _find_range_index(F.col(key_col), lower_bounds)
    )
    range_counts = dict(
        with_range.groupBy("_range").agg(F.count_if(flag_col)).collect()
    )
    prefix_sums = list(
        accumulate(
            (range_counts.get(index, 0) for index in range(len(lower_bounds))),
            initial=0,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(prefix_sums)), "array<long>"), F.col("_range")
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_count = offset + F.count_if(flag_col).over(window)
    return with_range.repartitionById(max(len(lower_bounds), 1), "_range").select(
        *df.columns, running_count.alias(output_col)
    )


def _compute_range_bounds(
    keys_df: DataFrame, key_col: str
) -> tuple[list[str], list[str]]:
    """Return the minimum and maximum key of each range. There is at most one range per shuffle partition."""
    n_ranges = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_modulus = keys_df.count() // (n_ranges * SAMPLES_PER_RANGE) + 1
    sample = sorted(
        row[0]
        for row in keys_df.filter(F.xxhash64(key_col) % sample_modulus == 0)
        .distinct()
        .collect()
    )
    split_points = sample[:: len(sample) // n_ranges + 1]
    bounds = sorted(
        keys_df.groupBy(_find_range_index(F.col(key_col), split_points))
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return [lower for _, lower, _ in bounds], [upper for _, _, upper in bounds]


def _find_range_index(key: Column, lower_bounds: list[str]) -> Column:
    """Binary search for the index of the last lower bound that is <= `key`, or 0 if there is none."""

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(_string_array_literal(lower_bounds), low + step) <= key, low + step
        ).otherwise(low)

    return F.aggregate(
        F.lit([1 << power for power in range(len(lower_bounds).bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )


def _string_array_literal(texts: list[str]) -> Column:
    return F.from_json(F.lit(json.dumps(texts)), "array<string>")
