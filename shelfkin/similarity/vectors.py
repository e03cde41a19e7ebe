"""Short, non-negative sparse vectors, such as the term weights of a text, and their partitioning for similarity search.

Two vectors can only score above 0 if they share a feature. Each vector is therefore replicated to a *tile*, a group of
bounded size, for each of its features. Rare features share tiles, and a medium-frequency feature has its own.
A *hot* feature occurs in too many vectors for one tile, and is searched through the inverted index in `postings`.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.plans.skew import top_k_per_key
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity.postings import Postings, may_reach_threshold
from shelfkin.similarity.votes import VOTES_PER_TASK

# `reach` is only an upper bound on a norm, so single precision is safe once it is padded beyond the rounding error.
NORM_BOUND_MARGIN = 1 + 2e-7
# Low enough to keep the bands table far smaller than the postings table.
NUM_HOT_FEATURE_BANDS = 1 << 10
# Only the upper 32 bits of the `family` hash are used as the tile id.
FAMILY_MASK = -1 << 32
# If the entry-weighted mean vector length exceeds this, an enlarged tile might not fit in memory.
SHORT_VECTOR_LENGTH = 64


@dataclass(frozen=True)
class TileConfig:
    """Partitioning settings. They do not affect exact results.

    Features in up to `rare` vectors are packed into tiles of about `pack` vectors. Those in more than `crowded` are
    split into chunks of about `chunk` vectors, and each chunk is compared with about `askers` queries at a time.
    An all-vector top-k search prunes inside its tasks, and multiplies `crowded` and `askers` by `stretch`.
    """

    rare: int = 64
    pack: int = 256
    crowded: int = 2048
    chunk: int = 512
    askers: int = 4096
    votes_per_task: int = VOTES_PER_TASK
    stretch: int = 1


LARGE_TILES = TileConfig(stretch=32)


def feature_statistics() -> list[Column]:
    """Return per-feature aggregates: the document frequency (`holders`) and a hash of the vector ids (`family`).

    Features that occur in the same set of vectors have the same `family`.
    """
    return [
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("id").bitwiseAND(FAMILY_MASK)).alias("family"),
    ]


def collect_vectors(weights: DataFrame) -> DataFrame:
    """Return one row per `id` with its `raw_norm`. Other columns and `reach` become arrays, rarest feature first."""
    field_names = [
        "holders",
        "feature",
        *weights.drop("id", "raw_norm", "holders", "feature").columns,
        "reach",
    ]
    entries = F.sort_array(F.collect_list(F.struct(*field_names))).alias("cells")
    rows = (
        _with_norm_bound(weights)
        .groupBy("id")
        .agg(entries, F.max("raw_norm").alias("raw_norm"))
    )
    return rows.select(
        "id", *[F.col("cells")[name].alias(name) for name in field_names], "raw_norm"
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode the output of `collect_vectors` back into one row per id and feature."""
    return vectors.select(
        "id",
        F.inline(F.arrays_zip(*vectors.drop("id", "raw_norm", "reach").columns)),
        "raw_norm",
    )


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors, one `(id, entries, norm, floor)` row each, where `floor` is the vector's score threshold.

    Entries are sorted from the rarest feature to the most common. An entry's weight is its `value` divided by `norm`;
    values repeat, so they compress far better than weights. `n_copied` is an upper bound on the entries across all
    tiles. `n_stretched` is the same bound for enlarged tiles, or None if the vectors are too long for those.
    """

    rows: DataFrame
    sizes: TileConfig
    n_packs: int
    longest: int
    most_holders: int
    n_copied: int
    n_stretched: int | None

    @classmethod
    def gather(cls, weights: DataFrame, config: TileConfig = TileConfig()) -> "Vectors":
        """Build vectors from rows of `(id, feature, weight, holders, family)`.

        If the rows have a `raw_weight` and their vector's `raw_norm`, the weight must equal `raw_weight / raw_norm`.
        """
        if "raw_norm" not in weights.columns:
            weights = weights.withColumns(
                {"raw_weight": F.col("weight"), "raw_norm": F.lit(1.0)}
            )
        entries = F.sort_array(F.collect_list(_entry_struct(F.col))).alias("entries")
        rows = (
            _with_norm_bound(weights)
            .groupBy("id")
            .agg(entries, F.max("raw_norm").alias("norm"))
        )
        rows, metrics = materialize_with_metrics(
            rows, compact=True, **_vector_metrics(F.col("entries.holders"), config)
        )
        return cls._of_measured(rows, config, metrics)

    @classmethod
    def shared_of(
        cls, vectors: DataFrame, config: TileConfig = TileConfig()
    ) -> "Vectors":
        """Read vectors in place from persisted `collect_vectors` output, dropping features unique to one vector."""
        zipped = F.arrays_zip("holders", "feature", "family", "raw_weight", "reach")
        entries = F.transform(
            F.filter(zipped, lambda entry: entry.holders > 1),
            lambda entry: _entry_struct(entry.getField),
        )
        overlapping = vectors.filter(F.array_max("holders") > 1)
        doc_freqs = overlapping.select(F.array_remove("holders", 1).alias("holders"))
        metrics = doc_freqs.agg(
            *[
                value.alias(name)
                for name, value in _vector_metrics(F.col("holders"), config).items()
            ]
        )
        rows = overlapping.select(
            "id", entries.alias("entries"), F.col("raw_norm").alias("norm")
        )
        return cls._of_measured(rows, config, metrics.first().asDict())

    @classmethod
    def _of_measured(
        cls, rows: DataFrame, config: TileConfig, metrics: dict
    ) -> "Vectors":
        counts = {name: int(value or 0) for name, value in metrics.items()}
        if counts.pop("typical_length") > SHORT_VECTOR_LENGTH:
            counts["n_stretched"] = None
        rows = rows.select("id", "entries", "norm", F.lit(0.0).alias("floor"))
        return cls(rows, config, counts.pop("n_rare") // config.pack + 1, **counts)

    @property
    def has_crowds(self) -> bool:
        return self.most_holders > self.sizes.crowded

    def stretched(self) -> "Vectors":
        """Enlarge the tiles so that far more frequent features get their own, if the vectors are short enough."""
        if self.n_stretched is None:
            return self
        scaled_limits = {
            name: getattr(self.sizes, name) * self.sizes.stretch
            for name in ("crowded", "askers")
        }
        return replace(
            self,
            sizes=replace(self.sizes, stretch=1, **scaled_limits),
            n_copied=self.n_stretched,
        )

    def with_floor(self, threshold: Column) -> "Vectors":
        return replace(self, rows=self.rows.withColumn("floor", threshold))

    def joined(self, table: DataFrame) -> "Vectors":
        """Left join a table that has at most one row per id."""
        return replace(self, rows=self.rows.join(table, "id", "left"))

    def in_tiles(self, for_shards: bool = False, above: int = 0) -> DataFrame:
        """Replicate each vector to the `tile` of every non-hot feature at which it can still reach its threshold.

        Each replica omits the features rarer than the one it is keyed on. A pair therefore gets its exact score in the
        tile of its rarest shared feature, and at most that score elsewhere. With `for_shards`, dividing the weights by
        `norm` and packing small tiles together are deferred to the receiving task.
        Only features with a document frequency greater than `above` are used.
        """

        def is_prefix_entry(entry: Column) -> Column:
            return (entry.holders <= self.sizes.crowded) & may_reach_threshold(
                entry.reach, F.col("floor")
            )

        def get_tile_id(entry: Column) -> Column:
            if for_shards:
                return entry.family
            return F.when(
                entry.holders <= self.sizes.rare, F.pmod(entry.family, self.n_packs)
            ).otherwise(entry.family)

        # The filter keeps a prefix of the entries, so a position in `tiles` is also a position in the vector.
        start = F.array_position("tiles", F.col("tile")).cast("int")
        tiles = F.transform(F.filter("entries", is_prefix_entry), get_tile_id)
        rows = (
            self.rows.withColumn("entries", self._commoner_than(above))
            if above
            else self.rows
        )
        return (
            rows.withColumns(
                _vector_array_columns("entries", for_shards) | {"tiles": tiles}
            )
            .withColumn("tile", F.explode(F.array_distinct("tiles")))
            .withColumns(
                {
                    name: F.slice(name, start, F.size(name))
                    for name in ("features", "weights")
                }
            )
            .drop("entries", "tiles")
        )

    def at_crowds(self) -> DataFrame:
        """Replicate each vector's hot entries for every hot `feature` whose `reach` can still meet the threshold.

        `n_rarer` is the number of hot features that precede that feature in the vector.
        """
        return (
            self.rows.withColumn("crowded", self._crowded())
            .withColumns(_vector_array_columns("crowded"))
            .select("*", F.posexplode_outer("crowded").alias("n_rarer", "entry"))
            .select("*", "entry.feature", "entry.reach")
            .drop("entries", "crowded", "entry")
            .filter(may_reach_threshold(F.col("reach"), F.col("floor")))
        )

    def crowd_postings(self, copies: int | None, *extra_dedup_keys: str) -> Postings:
        """Build an inverted index of the hot features.

        Vectors with identical hot entries tie for any query that shares no other feature with them. Ties go to the
        lowest ids, so a top-k search needs only the first `copies` duplicates, however large the group.
        """
        vectors = self
        if copies is not None:
            # Sorting by a hash first avoids array comparisons, except between true duplicates.
            hashed = self.crowded_parts().rows.withColumn(
                "hash", F.xxhash64("entries", "norm")
            )
            deduplicated = top_k_per_key(
                hashed, ["hash", "entries", "norm", *extra_dedup_keys], ["id"], copies
            )
            vectors = replace(self, rows=materialize(deduplicated.drop("hash", "rank")))
        posting_rows = vectors.at_crowds().select(
            "feature", "reach", "id", "features", "weights"
        )
        # The top chunk must be large enough to fill a top-k list, or it yields no score lower bound.
        return Postings.build(
            posting_rows,
            max(self.sizes.chunk, 2 * (copies or 0)),
            NUM_HOT_FEATURE_BANDS,
        )

    def crowded_parts(self) -> "Vectors":
        """Keep only the hot features, dropping vectors that have none."""
        return replace(
            self,
            rows=self.rows.withColumn("entries", self._crowded()).filter(
                F.size("entries") > 0
            ),
        )

    def _crowded(self) -> Column:
        return self._commoner_than(self.sizes.crowded)

    def _commoner_than(self, doc_freq: int) -> Column:
        return F.filter("entries", lambda entry: entry.holders > doc_freq)


def _with_norm_bound(weights: DataFrame) -> DataFrame:
    suffix_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("holders"), F.desc("feature"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    suffix_norm = F.sqrt(
        F.sum(F.col("raw_weight") * F.col("raw_weight")).over(suffix_window)
    )
    return weights.withColumn(
        "reach", (suffix_norm / F.col("raw_norm") * NORM_BOUND_MARGIN).cast("float")
    )


def _entry_struct(get_field: Callable[[str], Column]) -> Column:
    fields = {
        "holders": get_field("holders"),
        "feature": get_field("feature"),
        "family": F.shiftright(get_field("family"), 32).cast("int"),
        "value": get_field("raw_weight"),
        "reach": get_field("reach"),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _vector_metrics(doc_freqs: Column, config: TileConfig) -> dict[str, Column]:
    """Return aggregates over all vectors, given each vector's array of feature document frequencies."""
    length = F.size(doc_freqs).cast("long")

    def count_features_up_to(limit: int) -> Column:
        return F.size(F.filter(doc_freqs, lambda doc_freq: doc_freq <= limit))

    def count_replicated_entries(limit: int) -> Column:
        return F.sum(
            count_features_up_to(limit)
            * (length - (count_features_up_to(limit) - 1) / 2)
        )

    return {
        "n_copied": count_replicated_entries(config.crowded),
        "n_stretched": count_replicated_entries(config.crowded * config.stretch),
        "n_rare": F.sum(count_features_up_to(config.rare)),
        "longest": F.max(length),
        "typical_length": F.try_divide(F.sum(length * length), F.sum(length)),
        "most_holders": F.max(F.array_max(doc_freqs)),
    }


def _vector_array_columns(entries_col: str, raw: bool = False) -> dict[str, Column]:
    values = F.col(f"{entries_col}.value")
    weights = (
        values if raw else F.transform(values, lambda value: value / F.col("norm"))
    )
    return {"features": F.col(f"{entries_col}.feature"), "weights": weights}
