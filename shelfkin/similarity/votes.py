"""Vote aggregation and top-k ranking: the final step of every search and recommender in this package.

A vote list (`ballots`) is a row `(id, rec_ids, scores)` of bounded length, in which the owner `id` gives each
candidate a score. An optional `factor` multiplies the scores, and an optional `source` identifies their origin.
A neighbour list is also a valid vote list. `rank_votes` also accepts vote lists encoded by `packing`.

A *shared* vote list `(owners, rec_ids, scores)` represents one vote list per `(id, factor)` in `owners`. It is
shuffled once to each shard of owners and only expanded there. A basket, whose owners are also its candidates, is
shuffled the same way as a `parcels` payload.
"""

from functools import partial
from math import ceil
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding, round_score
from shelfkin.plans.sizing import MAX_TASKS, repartition_for_compute
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize_with_count
from shelfkin.similarity import kernels, packing, parcels, shards
from shelfkin.similarity.lists import LISTS_SCHEMA, top_k_lists, id_array_literal

VOTES_PER_TASK = 8_000_000
# Sentinel score that excludes a candidate from the owner's list, regardless of its other votes.
EXCLUSION_SCORE = float("-inf")

CombineMode = Literal["sum", "max"]


def find_skewed_keys(
    loads: DataFrame, votes_per_task: int = VOTES_PER_TASK
) -> DataFrame | None:
    """Return the owner ids with too many votes for one task, or None if there are none.

    `loads` has rows of `(id, load)`, where `load` is an upper bound on the owner's vote count.
    """
    skewed_keys, n_skewed = materialize_with_count(
        loads.filter(F.col("load") > votes_per_task).select("id")
    )
    return skewed_keys if n_skewed else None


def rank_votes(
    ballots: DataFrame,
    k: int,
    skewed_keys: DataFrame | None,
    combine: CombineMode = "sum",
    rounding: Rounding = round_score,
    min_votes: int | None = None,
    skip_self: bool = True,
) -> DataFrame:
    """Return each owner's top `k` candidates, ordered by rounded total score and then by id.

    With `min_votes`, candidates need at least that many votes, and the counts are returned in `n_votes`. If the input
    has a `source`, `sources` holds the source of each candidate's largest vote, the lowest on a tie. Disable
    `skip_self` when owners and candidates are different entity types.

    A non-skewed owner's votes are shuffled to one task and aggregated as arrays. Votes for `skewed_keys` are
    aggregated per candidate across all tasks instead, which is slower but has no size limit.
    """
    kernel = _ranking_kernel(k, combine, rounding, min_votes, skip_self)
    is_packed = "packed" in ballots.columns
    kernel = partial(packing.on_unpacked, kernel) if is_packed else kernel
    regular_votes = repartition_for_compute(
        ballots if skewed_keys is None else lookup(ballots, skewed_keys, "id", "anti"),
        "id",
    )
    lists = regular_votes.sortWithinPartitions("id").mapInArrow(
        kernel, _lists_schema(ballots, min_votes)
    )
    if skewed_keys is None:
        return lists
    skewed_votes = lookup(ballots, skewed_keys, "id", "semi")
    skewed_votes = unpack_lists(skewed_votes) if is_packed else skewed_votes
    return lists.unionByName(
        rank_skewed_votes(skewed_votes, k, combine, rounding, min_votes, skip_self)
    )


def rank_skewed_votes(
    ballots: DataFrame,
    k: int,
    combine: CombineMode,
    rounding: Rounding,
    min_votes: int | None,
    skip_self: bool = True,
) -> DataFrame:
    """Like `rank_votes`, but treat every owner as a skewed key."""
    return totals_to_top_k_lists(
        aggregate_pair_scores(ballots, combine, skip_self).filter(
            F.col("score") > EXCLUSION_SCORE
        ),
        k,
        rounding,
        min_votes,
    )


def totals_to_top_k_lists(
    totals: DataFrame, k: int, rounding: Rounding, min_votes: int | None
) -> DataFrame:
    """Convert the output of `aggregate_pair_scores` to top-k lists."""
    totals = (
        totals.drop("n_votes")
        if min_votes is None
        else totals.filter(F.col("n_votes") >= min_votes)
    )
    return top_k_lists(totals.withColumn("score", rounding(F.col("score"))), k)


def rank_shared_votes(
    sharded: DataFrame,
    k: int,
    rounding: Rounding,
    min_votes: int | None,
    shortcut: shards.ShortlistConfig | None = None,
) -> DataFrame:
    """Like `rank_votes`, for the output of `in_shards` with baskets. With `shortcut`, some entries may be missed."""
    rank = _ranking_kernel(k, "sum", rounding, min_votes, skip_self=True)
    kernel = partial(shards.rank_shards, rank=rank, shortcut=shortcut)
    return sharded.sortWithinPartitions("shard").mapInArrow(
        kernel, _lists_schema(sharded, min_votes)
    )


def rank_shared_votes_with_slack(
    sharded: DataFrame,
    k: int,
    rounding: Rounding,
    min_votes: int | None,
    shortcut: shards.ShortlistConfig | None,
) -> DataFrame:
    """Like `rank_shared_votes` for rows marked `is_final`.

    Other owners get the unrounded totals of the candidates that could still make their top `k`.
    """
    rank = _ranking_kernel(k, "sum", rounding, min_votes, skip_self=True)
    select_contenders = partial(
        kernels.contenders, k=k, min_votes=min_votes or 0, unit=1 / rounding.scale
    )
    kernel = partial(
        shards.rank_shards, rank=rank, shortcut=shortcut, contenders=select_contenders
    )
    schema = f"{LISTS_SCHEMA}, n_votes array<long>, is_final boolean"
    return sharded.sortWithinPartitions("shard").mapInArrow(kernel, schema)


def in_shards(
    shared_votes: DataFrame,
    n_votes: float,
    votes_per_shard: int,
    baskets: DataFrame | None = None,
) -> DataFrame:
    """Shuffle each shared vote list to its owners' shards. The shard count scales with `n_votes`.

    No owner may be a skewed key. Optional `baskets`, with `cells` of `(id, value, norm, offered, slack, owns)`, are
    included in the shuffle for `rank_shared_votes` and `rank_shared_votes_with_slack`.
    """
    cores = shared_votes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(n_votes / votes_per_shard / cores), 1) * cores

    def get_shard_id(owner: Column) -> Column:
        return F.pmod(F.hash(owner["id"].cast("long")), F.lit(n_shards))

    shard_ids = F.transform("owners", get_shard_id)
    owners_in_shard = F.filter(
        "owners", lambda _, index: F.col("homes")[index] == F.col("shard")
    )
    replicated = shared_votes.withColumn("homes", shard_ids).withColumn(
        "shard", F.explode(F.array_distinct("homes"))
    )
    routed = replicated.select(
        "shard", owners_in_shard.alias("owners"), "rec_ids", "scores"
    )
    if baskets is not None:
        basket_arrays = baskets.select(
            *[
                F.col(f"cells.{name}").alias(f"{name}s")
                for name in ("id", "value", "norm", "slack")
            ],
            F.col("cells.offered").alias("offered"),
            F.transform(
                "cells",
                lambda entry: F.when(entry.owns, get_shard_id(entry)).otherwise(-1),
            ).alias("homes"),
        )
        routed = routed.unionByName(
            basket_arrays.mapInArrow(shards.deal_baskets, parcels.PAYLOAD_SCHEMA),
            allowMissingColumns=True,
        )
    return routed.repartitionById(min(n_shards, MAX_TASKS), "shard")


def packed(lists: DataFrame) -> DataFrame:
    """Encode `rec_ids` and `scores`, which must be non-negative, as one compact binary `packed` column."""
    return lists.mapInArrow(
        packing.pack_batches,
        f"{lists.drop('rec_ids', 'scores').schema.toDDL()}, packed binary",
    )


def unpack_lists(lists: DataFrame) -> DataFrame:
    schema = f"{lists.drop('packed').schema.toDDL()}, rec_ids array<long>, scores array<double>"
    return lists.mapInArrow(partial(packing.on_unpacked, iter), schema)


def to_shared_votes(ballots: DataFrame) -> DataFrame:
    return ballots.select(
        F.array(F.struct("id", F.lit(1.0).alias("factor"))).alias("owners"),
        "rec_ids",
        "scores",
    )


def explode_shared_votes(shared_votes: DataFrame) -> DataFrame:
    """Explode each shared vote list into one row per owner."""
    return shared_votes.select(
        F.inline("owners"), *[name for name in shared_votes.columns if name != "owners"]
    )


def build_padding_votes(owners: DataFrame, candidates: list[int]) -> DataFrame:
    """Build zero-score votes from every owner for the same few candidates, to pad short lists."""
    return owners.select(
        "id",
        id_array_literal(candidates).alias("rec_ids"),
        F.array_repeat(F.lit(0.0), len(candidates)).alias("scores"),
    )


def build_packed_padding_votes(owners: DataFrame, candidates: list[int]) -> DataFrame:
    """Like `build_padding_votes`, but pack the vote list once on the driver."""
    schema = pa.schema(
        {"rec_ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())}
    )
    padding = packing.pack(
        pa.table({"rec_ids": [candidates], "scores": [[0.0] * len(candidates)]}, schema)
    )
    return owners.select("id", F.lit(padding["packed"][0].as_py()).alias("packed"))


def aggregate_pair_scores(
    ballots: DataFrame, combine: CombineMode = "sum", skip_self: bool = True
) -> DataFrame:
    """Return the unrounded `score` and `n_votes` per owner and candidate. Sharded input is not reshuffled."""
    votes = ballots.select("*", F.posexplode("rec_ids").alias("_index", "rec_id"))
    if skip_self:
        votes = votes.filter(F.col("rec_id") != F.col("id"))
    weighted_score = F.get("scores", "_index") * (
        F.col("factor") if "factor" in ballots.columns else F.lit(1.0)
    )
    aggregates = [
        (F.sum if combine == "sum" else F.max)(weighted_score).alias("score"),
        F.count("*").alias("n_votes"),
    ]
    if "source" in ballots.columns:
        aggregates.append(
            F.min(F.struct(-weighted_score, "source"))["source"].alias("source")
        )
    return (
        votes.groupBy("id", "rec_id", *{"shard"}.intersection(ballots.columns))
        .agg(*aggregates)
        .drop("shard")
    )


def _ranking_kernel(
    k: int,
    combine: CombineMode,
    rounding: Rounding,
    min_votes: int | None,
    skip_self: bool,
) -> partial:
    return partial(
        kernels.rank_ballots,
        k=k,
        add=combine == "sum",
        min_votes=min_votes,
        skip_self=skip_self,
        scale=rounding.scale,
        offset=rounding.offset,
    )


def _lists_schema(ballots: DataFrame, min_votes: int | None) -> str:
    optional_columns = {
        "n_votes": min_votes is not None,
        "sources": "source" in ballots.columns,
    }
    return ", ".join(
        [
            LISTS_SCHEMA,
            *[
                f"{name} array<long>"
                for name, is_included in optional_columns.items()
                if is_included
            ],
        ]
    )
