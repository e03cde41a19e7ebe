"""Running aggregates over ordered data that is too large for a single task.

A plain window sends each key, or the whole table if there is no key, to a single task. Here the rows
are range-partitioned into ordered segments of equal size. The window is evaluated per segment, and a summary
with one row per segment and key supplies the aggregates of the preceding segments. Spark's warning about
an unpartitioned window refers to that summary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize

SEGMENT_COL = "_segment"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be combined with `merge`. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda prior, current: F.coalesce(prior + current, prior, current)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str | Column],
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add a column for each entry in `aggregates`, computed per key over the rows up to the current one.

    The `keys` columns must not contain nulls.
    """
    # Range boundaries are sampled, so materialize the segments to keep them consistent across both reads.
    segments = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SEGMENT_COL, F.spark_partition_id()
        )
    )

    # Only a segment's first key can span earlier segments, so the broadcast has at most one row per segment.
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        segments.groupBy(SEGMENT_COL, *keys)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            SEGMENT_COL,
            *keys,
            F.count("*").over(prior_window).alias("_n_earlier"),
            *[
                agg.aggregate(F.col(name)).over(prior_window).alias(f"_earlier_{name}")
                for name, agg in aggregates.items()
            ],
        )
        .filter("_n_earlier > 0")
    )

    frame_end = Window.currentRow if include_current else -1
    segment_window = (
        Window.partitionBy(SEGMENT_COL, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    running_cols = [
        agg.merge(
            F.col(f"_earlier_{name}"), agg.aggregate(agg.value).over(segment_window)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return segments.join(
        F.broadcast(prior_aggregates), [SEGMENT_COL, *keys], "left"
    ).select(*df.columns, *running_cols)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a consecutive, 1-based `position` in the given order. Unlike a running count, this shuffles the rows once."""
    index_cols = {
        SEGMENT_COL: F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    segments = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(index_cols)
    )
    segment_sizes = segments.groupBy(SEGMENT_COL).agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    offset = F.sum("size").over(Window.orderBy(SEGMENT_COL)) - F.col("last_place")
    with_offsets = segments.join(
        F.broadcast(segment_sizes.select(SEGMENT_COL, offset.alias("_shift"))),
        SEGMENT_COL,
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("position")
    )


def join_top_n_rows(
    df: DataFrame, ranked_df: DataFrame, page_size: int = 32
) -> DataFrame:
    """Join each row of `df` to the first `n_leading` rows of `ranked_df`, according to its `position` column.

    Positions are bucketed into pages for an equi-join, so the cost is proportional to the output size.
    """
    pages = materialize(
        ranked_df.withColumn("_page", F.ceil(F.col("position") / page_size))
    )
    required_pages = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(1), F.ceil(F.col("n_leading") / page_size)))
    )
    return (
        lookup(required_pages, pages, "_page")
        .filter(F.col("position") <= F.col("n_leading"))
        .drop("_page")
    )
