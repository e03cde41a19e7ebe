"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

Each document has an expected copy count of `target / source_size`. The integer part is always emitted. Fractional parts
are rounded in pairs, by randomly shifting word mass from one to the other until one of them is 0 or 1. This preserves
both each document's expected copy count and the source's total word count. Rounding runs as a tree reduction: each leaf
of documents leaves one unresolved fraction, which is passed up to the next level. All random draws are derived from
hashes, so the result does not depend on partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import find_group_bounds, map_groups
from shelfkin.llm.documents import (
    DOC_KEY_COLUMNS,
    id_sort_key,
    repeat_rows,
    row_hash,
    text_or_empty,
    row_struct,
)
from shelfkin.plans.ordering import with_global_row_number
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FAN_IN = 1024
_NODE_KEY_COLUMNS = ["source_no", "node"]
_FRACTIONS_SCHEMA = "source_no long, node long, n_nodes long, doc long, tag long, size long, fraction double"

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("position") - 1) % len(weights)).cast("int")
    ]
    return lambda sources: with_global_row_number(
        sources, [F.asc_nulls_last("source")]
    ).withColumn("weight", weight)


class SourceMixture:
    """Computes how many times to sample each row of `docs`, a DataFrame with `doc_id`, `text` and `source`.

    A budget of `scale` times the corpus word count is split across sources by weight. Each source is capped at
    `max_copies` times its own word count, and the excess is redistributed to the others. Each source's sampled word
    count is within half a document of its target.

    Null sources and null ids are treated as ordinary values. Documents without words, including null text, are never
    sampled. Copies are distributed as evenly as possible across duplicate rows. Empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFunction,
        scale: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2 or max_copies < 1 or scale < 0:
            raise ValueError("A mix needs fan_in >= 2, max_copies >= 1 and scale >= 0.")
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        rows = docs.select(
            row_struct(), id_sort_key().alias("doc"), "doc_id", "source", word_count
        )
        self._rows = rows.withColumn("tag", row_hash())
        distinct_docs, metrics = materialize_with_metrics(
            self._rows.groupBy(*DOC_KEY_COLUMNS, "doc_id", "source", "size").agg(
                F.count("*").alias("n_rows")
            ),
            most=F.max("n_rows"),
        )
        self._most_copies = (metrics["most"] or 0) * max_copies

        source_totals = distinct_docs.groupBy("source").agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        sources = _with_targets(weights(materialize(source_totals)), scale, max_copies)
        # Wrap the join key in an array to make it null-safe: arrays compare equal even when their element is null.
        join_key = F.array("source").alias("name")
        allocations = lookup(
            distinct_docs.select("*", join_key),
            sources.select("*", join_key).drop("source"),
            "name",
            counted_in="n_units",
        )
        sampling_rate = F.least(
            F.col("target") / F.col("source_size"), F.lit(float(max_copies))
        )
        allocations = allocations.withColumn(
            "due",
            F.when(F.col("size") > 0, sampling_rate * F.col("n_rows")).otherwise(0.0),
        )
        rounded_up = _round_fractions(
            allocations.withColumn("fraction", F.col("due") % 1).filter("fraction > 0"),
            seed,
            fan_in,
        )
        copies = F.floor("due") + F.coalesce("extra", F.lit(0))
        self._units = allocations.join(
            rounded_up.withColumn("extra", F.lit(1)), DOC_KEY_COLUMNS, "left"
        ).withColumn("copies", copies)

    def plan(self) -> DataFrame:
        """Return `(doc_id, source, size, source_size, target, copies)` for every input row, with sizes in words."""
        rows = repeat_rows(self._units, "n_rows", self._most_copies)
        copies = F.expr("(copies + copy) div n_rows").alias("copies")
        return rows.select("doc_id", "source", "size", "source_size", "target", copies)

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, each repeated according to its sampled copy count."""
        copy_counts = materialize(
            self._units.filter("copies > 0").select(*DOC_KEY_COLUMNS, "copies")
        )
        rows = (
            self._rows.select(*DOC_KEY_COLUMNS, "row")
            .dropDuplicates(DOC_KEY_COLUMNS)
            .join(copy_counts, DOC_KEY_COLUMNS)
        )
        return repeat_rows(rows, "copies", self._most_copies).select("row.*")


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's `target` word count, computed by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the excess from the capped ones.
    """
    sources, metrics = materialize_with_metrics(
        sources.withColumn("source_no", F.monotonically_increasing_id()),
        words=F.sum("source_size"),
    )
    word_cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = word_cap < F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (scale * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(word_cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _round_fractions(allocations: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Return the keys of the documents whose `fraction` is rounded up."""
    pending = allocations.withColumn("n_nodes", F.ceil(F.col("n_units") / fan_in))
    pending = pending.withColumn(
        "node", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, F.lit(seed)), F.col("n_nodes"))
    )
    is_unresolved = (F.col("fraction") % 1 > 0) & (F.col("n_nodes") > 1)
    rounded_up_dfs = []
    for level in count():
        with_draws = pending.select(
            *_NODE_KEY_COLUMNS,
            "n_nodes",
            *DOC_KEY_COLUMNS,
            "size",
            "fraction",
            _uniform_draw(seed, level)
        )
        rounded, metrics = materialize_with_metrics(
            map_groups(
                with_draws.repartition(*_NODE_KEY_COLUMNS),
                _NODE_KEY_COLUMNS,
                _FRACTIONS_SCHEMA,
                _round_node_fractions,
            ),
            n_open=F.count_if(is_unresolved),
        )
        # The fraction left at a source's root node cannot be paired, so it is rounded to the nearest integer.
        rounded_up_dfs.append(
            rounded.filter(~is_unresolved & (F.col("fraction") >= 0.5)).select(
                *DOC_KEY_COLUMNS
            )
        )
        if not metrics["n_open"]:
            return reduce(lambda acc, df: acc.union(df), rounded_up_dfs)
        parent_columns = {
            "node": F.floor(F.col("node") / fan_in),
            "n_nodes": F.ceil(F.col("n_nodes") / fan_in),
        }
        pending = rounded.filter(is_unresolved).withColumns(parent_columns)


def _uniform_draw(seed: int, level: int) -> Column:
    return (
        F.shiftrightunsigned(
            F.xxhash64(*DOC_KEY_COLUMNS, F.lit(seed), F.lit(level)), 11
        )
        / 2.0**53
    ).alias("draw")


def _round_node_fractions(table: pa.Table) -> Iterator[pa.RecordBatch]:
    # Process long documents first, so that the unresolved fraction tends to belong to a short one.
    table = table.sort_by(
        [
            (name, "descending")
            for name in (*_NODE_KEY_COLUMNS, "size", *DOC_KEY_COLUMNS)
        ]
    )
    sizes, fractions, draws = (
        table[name].to_numpy().tolist() for name in ("size", "fraction", "draw")
    )
    for start, end in pairwise(find_group_bounds(table, _NODE_KEY_COLUMNS)):
        fractions[start:end] = run_pivotal_sampling(
            sizes[start:end], fractions[start:end], draws[start:end]
        )
    rounded = table.drop_columns(["fraction", "draw"]).append_column(
        "fraction", pa.array(fractions, pa.float64())
    )
    yield from rounded.filter(np.array(fractions) > 0).to_batches()


def run_pivotal_sampling(
    sizes: Sequence[int], fractions: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but one fraction to 0 or 1, preserving their expected values and their sum weighted by `sizes`."""
    masses = [size * fraction for size, fraction in zip(sizes, fractions)]
    pivot = 0
    for i in range(1, len(masses)):
        max_gain = min(sizes[pivot] - masses[pivot], masses[i])
        max_loss = min(masses[pivot], sizes[i] - masses[i])
        receiver, donor = (
            (pivot, i) if draws[i] * (max_gain + max_loss) < max_loss else (i, pivot)
        )
        total = masses[receiver] + masses[donor]
        masses[receiver] = min(total, sizes[receiver])
        masses[donor] = min(total - masses[receiver], sizes[donor])
        pivot = donor if masses[receiver] == sizes[receiver] else receiver
    return [mass / size for mass, size in zip(masses, sizes)]
