"""Incrementally updated tables that avoid a full rewrite per batch and use compaction to limit their part count."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.plans.skew import lookup
from shelfkin.sources.store import PendingSnapshot, Snapshot

MAX_PUSHDOWN_VALUES = 100


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a base part with one row per key, followed by batches of changes.

    The row with the highest `recency` is the current row for its key. Upserts are append-only and idempotent,
    and their cost is proportional to the batch size. Keys must not be null.
    """

    name: str
    keys: tuple[str, ...]
    recency: Callable[[], Column]
    max_batches: int = 16
    compact: bool = False

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key. Only keys that have changes are deduplicated."""
        base = snapshot.read(self.name, slice(1))
        if len(snapshot.parts[self.name]) == 1:
            return base
        changes = snapshot.read(self.name, slice(1, None))
        keys = list(self.keys)
        candidates = base.join(changes, keys, "semi").unionByName(changes)
        return (
            base.join(changes, keys, "anti")
            .select(*base.columns)
            .unionByName(self.latest(candidates))
        )

    def read_whole(self, snapshot: Snapshot) -> DataFrame:
        """Like `read`, but for changes too large to broadcast. Shuffles the base once instead of twice."""
        base = snapshot.read(self.name, slice(1))
        keys = list(self.keys)
        if len(snapshot.parts[self.name]) == 1:
            return base
        changes = self.latest(snapshot.read(self.name, slice(1, None)))
        value_columns = [name for name in base.columns if name not in keys]
        changes = changes.select(
            *keys,
            self.recency().alias("_recency"),
            F.struct(*value_columns).alias("_new"),
        )
        is_newer = F.col("_stored").isNull() | (F.col("_recency") >= self.recency())
        merged_columns = {
            name: F.when(is_newer, F.col("_new")[name]).otherwise(F.col(name))
            for name in value_columns
        }
        joined = base.withColumn("_stored", F.lit(True)).join(changes, keys, "full")
        return joined.withColumns(merged_columns).select(*base.columns)

    def matching(self, snapshot: Snapshot, key_values: DataFrame) -> DataFrame:
        """Return the latest rows matching `key_values`, which holds distinct values of one key column."""
        return self.latest(filter_by_values(snapshot.read(self.name), key_values))

    def latest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.columns), self.recency())
        return df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")

    def upsert(self, pending: PendingSnapshot, df: DataFrame) -> DataFrame:
        """Append rows that are unique by key and return a scan of them. Compact the table every `max_batches`."""
        written = pending.append(
            self.name, df if self.name in pending else self._clustered(df), self.compact
        )
        if len(pending.parts[self.name]) > self.max_batches:
            pending.write(self.name, self._clustered(self.read(pending)), self.compact)
        return written

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Sort the base by key so that selective reads benefit from data skipping."""
        return df.orderBy(*self.keys)


def filter_by_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Semi-join to a single-column DataFrame of distinct values. Small sets use an IN filter for Parquet pushdown."""
    (column,) = values_df.columns
    values = [row[0] for row in values_df.take(MAX_PUSHDOWN_VALUES + 1)]
    return (
        df.filter(F.col(column).isin(values))
        if len(values) <= MAX_PUSHDOWN_VALUES
        else lookup(df, values_df, column, "semi")
    )


def append_batch(
    pending: PendingSnapshot, name: str, df: DataFrame, fan_in: int = 32
) -> DataFrame:
    """Append a batch to a table and return a scan of it.

    Uses tiered compaction: every `fan_in` parts in a tier are merged into one, so the part count stays logarithmic.
    """
    written = pending.append(name, df)
    n_batches = pending.notes[f"{name}_batches"] = (
        pending.notes.get(f"{name}_batches", 0) + 1
    )
    while n_batches % fan_in == 0:
        recent_parts_df = pending.read(name, slice(-fan_in, None))
        del pending.parts[name][-fan_in:]
        pending.append(name, recent_parts_df)
        n_batches //= fan_in
    return written
