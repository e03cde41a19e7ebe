"""Bloom filter joins for lookup tables that match few documents, to avoid shuffling the text of all the others."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.plans.sizing import can_broadcast

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Caps the broadcast size. A fuller filter yields more false positives, which the join itself still resolves correctly.
MAX_FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in the materialized `lookup_df` and rows whose keys definitely are not.

    Uses a blocked Bloom filter: a broadcast table of 64-bit words, where each key sets a few bits in a single word.
    """
    n_words = min(lookup_df.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        [_bit_mask(key_hash, 6 * n) for n in range(BITS_PER_KEY)],
    )
    bloom_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(key_mask).alias("filter_bits")
        )
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(bloom_df, might_contain, "semi"), df.join(
        bloom_df, might_contain, "anti"
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return every row whose keys are in `lookup_df`, plus a small number of false positives."""
    return split_by_bloom_filter(df, lookup_df, keys)[0]


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Left join a materialized `lookup_df` with at most one row per key, shuffling only the rows that may match."""
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, "left")
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    return candidates_df.join(lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    bit_index = F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
