"""Shuffle vectors by tile, then compute and prune their dot products within each task."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_score
from shelfkin.plans.sizing import MAX_TASKS, repartition_for_compute
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize
from shelfkin.similarity import kernels, packing, parcels, sweeps, tile_parcels
from shelfkin.similarity.lists import LISTS_SCHEMA
from shelfkin.similarity.postings import Postings
from shelfkin.similarity.vectors import TileConfig

_ROUNDING = {"scale": round_score.scale, "offset": round_score.offset}
PACKED_SCHEMA = "id long, packed binary"
# Approximate cap on the entries in a shard, since all of its tiles are held in memory at once.
ENTRIES_PER_SHARD = 1 << 22


@dataclass(frozen=True)
class TileScorer:
    """Applies `kernel` to each tile of `(tile, id, features, weights, floor)` rows. The result lists are unordered."""

    kernel: Callable[[pa.Table], pa.Table]
    sizes: TileConfig
    schema: str = LISTS_SCHEMA

    @classmethod
    def best(
        cls, k: int | None, config: TileConfig, skip_self: bool = True
    ) -> "TileScorer":
        """Build a scorer that keeps each vector's top `k` neighbours in a tile, or all that meet its threshold."""
        return cls(
            partial(kernels.score_tile, k=k, skip_self=skip_self, **_ROUNDING), config
        )

    @classmethod
    def linking(cls, config: TileConfig) -> "TileScorer":
        """Build a scorer that keeps one edge per vector.

        These edges form the same connected components as all the pairs that meet the threshold.
        """
        return cls(partial(kernels.link_tile, **_ROUNDING), config)

    def within(self, members: DataFrame) -> DataFrame:
        """Compare the members of each tile with one another."""
        return self._run(_with_roles(members, asks=True, offered=True))

    def across(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare each tile's queries with its candidates.

        Tiles with many queries are salted: the queries are split into slices and the candidates replicated to each.
        """
        slice_counts = materialize(
            queries.groupBy("tile").agg(
                F.ceil(F.count("*") / self.sizes.askers).alias("n_slices")
            )
        )
        salt = F.pmod(F.xxhash64("id"), F.col("n_slices"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
        queries = lookup(
            _with_roles(queries, asks=True, offered=False), slice_counts, "tile"
        ).withColumn("slice", salt)
        candidates = lookup(
            _with_roles(candidates, asks=False, offered=True), slice_counts, "tile"
        ).withColumn("slice", all_salts)
        members = queries.unionByName(candidates).withColumn(
            "tile", F.xxhash64("tile", "slice")
        )
        return self._run(members.drop("slice", "n_slices"))

    def against_chunks(self, probes: DataFrame, postings: Postings) -> DataFrame:
        """Compare each probe with the postings that have the same `feature` and `chunk`."""
        tile = F.xxhash64("feature", F.col("chunk").cast("long"))
        return self.across(
            probes.withColumn("tile", tile), postings.holders.withColumn("tile", tile)
        )

    def _run(self, members: DataFrame) -> DataFrame:
        kernel = self.kernel

        def apply_kernel(tile: pa.Table) -> pa.Table:
            return kernel(tile)

        return (
            repartition_for_compute(members, "tile")
            .groupBy("tile")
            .applyInArrow(apply_kernel, self.schema)
        )


@dataclass(frozen=True)
class TileSearcher:
    """Finds each vector's top `k` neighbours in tiles that may be far too large for an all-pairs comparison."""

    k: int
    sizes: TileConfig
    skip_self: bool

    def packing(self) -> TileScorer:
        """Build a scorer that returns the neighbours as packed vote lists."""
        sweep, pack = self._sweep(), packing.pack
        return TileScorer(
            lambda tile: pa.concat_tables(map(pack, sweep(tile))),
            self.sizes,
            PACKED_SCHEMA,
        )

    def proving(self) -> TileScorer:
        """Build a scorer that returns only `(id, proven)`, a lower bound on each vector's k-th best score."""
        sweep = self._sweep()
        get_bounds = partial(sweeps.proven_floors, k=self.k)
        return TileScorer(
            lambda tile: pa.concat_tables(map(get_bounds, sweep(tile))),
            self.sizes,
            "id long, proven double",
        )

    def within_shards(
        self, members: DataFrame, n_entries: int, thresholds: DataFrame | None = None
    ) -> DataFrame:
        """Search within each tile and return packed vote lists.

        `members` must be built with `for_shards` and have at most `n_entries` entries in total. Optional `thresholds`,
        as `(tile, id, floor)`, raise the members' thresholds after the shuffle, which avoids a join.
        """
        kernel = partial(tile_parcels.score, sweep=self._sweep())
        return self._in_shards(members, n_entries, thresholds, kernel, PACKED_SCHEMA)

    def floors_within_shards(
        self, members: DataFrame, n_entries: int, depth: int
    ) -> DataFrame:
        """Return `(id, tile, proven)` per member: a score reached by `k` of its tile's top `depth` members by norm."""
        kernel = partial(tile_parcels.prove, sweep=self._sweep(depth=depth), k=self.k)
        return self._in_shards(
            members, n_entries, None, kernel, "id long, tile int, proven double"
        )

    def _sweep(self, depth: int | None = None) -> tile_parcels.SweepFn:
        settings = {
            "k": self.k,
            "skip_self": self.skip_self,
            "block": self.sizes.chunk,
            "depth": depth,
        }
        return partial(sweeps.sweep, **settings, **_ROUNDING)

    def _in_shards(
        self,
        members: DataFrame,
        n_entries: int,
        thresholds: DataFrame | None,
        kernel: Callable,
        schema: str,
    ) -> DataFrame:
        cores = members.sparkSession.sparkContext.defaultParallelism
        scale = round_score.scale
        n_shards = max(ceil(n_entries / ENTRIES_PER_SHARD / cores), 1) * cores
        shard = F.pmod(F.hash("tile"), F.lit(n_shards)).alias("shard")
        scaled_threshold = F.ceil(F.col("floor") * scale - 1e-6).alias("floor")
        rows = members.select(
            shard, "tile", "id", "norm", scaled_threshold, "features", "weights"
        )
        payloads = rows.mapInArrow(tile_parcels.deal, parcels.PAYLOAD_SCHEMA)
        if thresholds is not None:
            payloads = payloads.unionByName(
                thresholds.dropna().select(shard, "id", scaled_threshold),
                allowMissingColumns=True,
            )
        payloads = payloads.repartitionById(min(n_shards, MAX_TASKS), "shard")
        kernel = partial(
            kernel, scale=scale, rare=self.sizes.rare, pack=self.sizes.pack
        )
        return payloads.sortWithinPartitions("shard").mapInArrow(kernel, schema)


def _with_roles(df: DataFrame, asks: bool, offered: bool) -> DataFrame:
    threshold = F.col("floor") if asks else F.lit(0.0)
    role_columns = [
        threshold.alias("floor"),
        F.lit(asks).alias("asks"),
        F.lit(offered).alias("offered"),
    ]
    return df.select("tile", "id", "features", "weights", *role_columns)
