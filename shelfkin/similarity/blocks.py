"""Exact block-wise search for dense data, where most pairs of vectors share a feature.

On such data, votes would far outnumber the cells and upper bounds prune few pairs. Instead, the vectors are
hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is scored in one task. The computation
is quadratic, but individual pairs are never materialized as rows.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding
from shelfkin.plans.sizing import MAX_TASKS, repartition_for_compute
from shelfkin.plans.workspace import materialize, materialize_result
from shelfkin.similarity.kernels import score_tile
from shelfkin.similarity.lists import LISTS_SCHEMA
from shelfkin.similarity.votes import rank_votes

# Block pairs are processed in passes, so that the shuffle files hold about this many copies of the vectors at a time.
MAX_COPIES_PER_PASS = 8


def find_nearest_in_blocks(
    cells: DataFrame,
    n_blocks: int,
    k: int,
    rounding: Rounding,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top `k` candidates with a positive score, given cells `(id, feature, weight, asks, offered)`.

    Uses at least `n_blocks` blocks. The `excluded` pairs `(id, rec_id)` are never returned.
    """
    spark = cells.sparkSession
    scale = rounding.scale
    offset = rounding.offset
    n_blocks = max(n_blocks, ceil(sqrt(2 * spark.sparkContext.defaultParallelism)))
    n_passes = ceil(n_blocks / MAX_COPIES_PER_PASS)
    n_tiles = n_blocks * (n_blocks + 1) // 2
    vectors = (
        repartition_for_compute(cells, "id")
        .groupBy("id", "asks", "offered")
        .agg(F.collect_list(F.struct("feature", "weight")).alias("cells"))
        .selectExpr(
            "id",
            "asks",
            "offered",
            "cells.feature as features",
            "cells.weight as weights",
            "0d as floor",
        )
    )
    if excluded is not None:
        exclusions = excluded.groupBy("id").agg(
            F.collect_list("rec_id").alias("barred")
        )
        vectors = vectors.join(exclusions, "id", "left").withColumn(
            "barred", F.coalesce("barred", F.array())
        )
    high = F.greatest("block", "other")
    low = F.least("block", "other")
    replicated = (
        materialize(vectors)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
    )

    def score_block_pair(tile: pa.Table) -> pa.Table:
        is_query, is_candidate, own_block, other_block = (
            tile[name].to_numpy() for name in ("asks", "offered", "block", "other")
        )
        columns = dict(zip(tile.column_names, tile.columns))
        results = []
        for block in np.unique(own_block):
            roles = {
                "asks": is_query & (own_block == block),
                "offered": is_candidate & (other_block == block),
            }
            results.append(
                score_tile(pa.table(columns | roles), k, True, scale, offset)
            )
        return pa.concat_tables(results)

    def run_pass(lists: DataFrame | None, pass_index: int) -> DataFrame:
        tiles = replicated.filter(F.col("tile") % n_passes == pass_index)
        tiles = tiles.withColumn("tile", F.floor(F.col("tile") / n_passes).cast("int"))
        partitioned = tiles.repartitionById(
            min(ceil(n_tiles / n_passes), MAX_TASKS), "tile"
        )
        partial_lists = partitioned.groupBy("tile").applyInArrow(
            score_block_pair, LISTS_SCHEMA
        )
        partial_lists = (
            partial_lists if lists is None else partial_lists.unionByName(lists)
        )
        return materialize_result(
            spark, lambda: rank_votes(partial_lists, k, None, "max", rounding)
        )

    lists = None
    for pass_index in range(n_passes):
        lists = run_pass(lists, pass_index)
    return lists
