"""Cross-document passage deduplication using a sparse suffix array.

Only suffixes that start at a minimiser are indexed, and anchors that occur just once are filtered out. The remaining
suffixes are shuffled with only the words that their windows cover. Each task sorts its suffixes, compares adjacent
ones and extends the matches in both directions. Overlapping matches in a document are then merged into passages.

A skewed anchor, with too many suffixes for one task, is exploded into individual windows, which are pre-aggregated by
their 128-bit keys. Duplicate suffixes are exploded only once and share the result. Both paths return exactly the words
covered by a window that also occurs in another document.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import (
    split_batches_by_size,
    map_batches,
    map_columns,
    map_groups,
)
from shelfkin.llm.documents import DOC_KEY_COLUMNS, document_key, text_bytes
from shelfkin.llm.joins import bloom_left_join, apply_bloom_filter
from shelfkin.llm.sparse_suffixes import Anchors, Minimisers, match_suffixes
from shelfkin.llm.words import hash_word_ngrams, find_word_bounds, hash_words
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

SUFFIXES_PER_ANCHOR = 1024
HASH_BYTES = 8
SPANS_TYPE = "array<struct<start:long,end:long>>"
_SUFFIXES_SCHEMA = (
    "doc long, tag long, anchor long, position long, n_left long, context binary"
)
_WINDOWS_SCHEMA = "doc long, tag long, anchor long, windows binary, starts array<long>"
_MATCHES_SCHEMA = "doc long, tag long, start long, end long, is_later boolean"
_RESULT_SCHEMA = f"text string, repeated_words long, removed_words long, repeated {SPANS_TYPE}, removed {SPANS_TYPE}"


def dedup_passages(
    docs: DataFrame,
    minimisers: Minimisers = Minimisers(),
    suffixes_per_anchor: int = SUFFIXES_PER_ANCHOR,
) -> DataFrame:
    """Deduplicate passages of at least `min_words` words across documents, keeping each in the first document only.

    For every row, returns `doc_id`, the remaining `text`, `repeated_words`, `removed_words`, and the `repeated` and
    `removed` spans as code point offsets into the original text. Words must match exactly; whitespace may differ.

    Documents are ordered by id, with nulls last and ties broken by a hash of the text. A passage that repeats only
    within one document is kept. Rows with the same id and text are treated as one document and get the same result.
    Null text is treated as empty, and empty input returns no rows.
    """
    texts = docs.select("doc_id", *document_key(), text_bytes().alias("text"))
    matches = materialize_result(
        docs.sparkSession, lambda: _matches(texts, minimisers, suffixes_per_anchor)
    )
    joined = bloom_left_join(texts, matches, DOC_KEY_COLUMNS)
    return map_columns(
        joined,
        ["doc_id"],
        ["text", "repeated", "removed"],
        _RESULT_SCHEMA,
        partial(map, _remove_spans),
    )


def _matches(
    texts: DataFrame, minimisers: Minimisers, suffixes_per_anchor: int
) -> DataFrame:
    """Return each affected document's `repeated` and `removed` spans as flat lists of start and end word offsets."""

    def compute_anchor_hashes(text_batch: list[bytes]) -> list[tuple]:
        return [(minimisers.anchors(hash_words(text)).hashes,) for text in text_batch]

    doc_anchors = materialize(
        map_columns(
            texts,
            DOC_KEY_COLUMNS,
            ["text"],
            "anchors array<long>",
            compute_anchor_hashes,
        )
    )
    anchors = doc_anchors.select(*DOC_KEY_COLUMNS, F.explode("anchors").alias("anchor"))
    repeated_anchors, metrics = materialize_with_metrics(
        anchors.groupBy("anchor").count().filter("count > 1"), most=F.max("count")
    )

    def extract_anchor_rows(
        target_anchors: DataFrame, describe: Callable, schema: str
    ) -> DataFrame:
        occurrences = lookup(
            apply_bloom_filter(anchors, target_anchors, ["anchor"]),
            target_anchors,
            "anchor",
            counted_in="count",
        )
        targets_by_doc = materialize(
            occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_set("anchor").alias("wanted")
            )
        )
        candidate_docs = (
            apply_bloom_filter(texts, targets_by_doc, DOC_KEY_COLUMNS)
            .select(*DOC_KEY_COLUMNS, "text")
            .dropDuplicates(DOC_KEY_COLUMNS)
            .join(targets_by_doc, DOC_KEY_COLUMNS)
        )
        return map_batches(
            candidate_docs,
            partial(_extract_anchor_columns, describe=describe, minimisers=minimisers),
            schema,
        )

    is_skewed = F.col("count") > suffixes_per_anchor
    suffixes = extract_anchor_rows(
        repeated_anchors.filter(~is_skewed), _extract_suffixes, _SUFFIXES_SCHEMA
    ).repartition("anchor")
    matches = map_groups(
        suffixes,
        ["anchor"],
        _MATCHES_SCHEMA,
        partial(_sort_and_match, minimisers=minimisers),
    )
    if (metrics["most"] or 0) > suffixes_per_anchor:
        windows = materialize(
            extract_anchor_rows(
                repeated_anchors.filter(is_skewed),
                _hash_suffix_windows,
                _WINDOWS_SCHEMA,
            )
        )
        matches = matches.union(_match_windows(windows, minimisers.min_words))
    span = F.array("start", "end")
    return matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.flatten(F.collect_list(span)).alias("repeated"),
        F.flatten(F.collect_list(F.when(F.col("is_later"), span))).alias("removed"),
    )


def _extract_anchor_columns(
    batches: Iterator[pa.RecordBatch], describe: Callable, minimisers: Minimisers
) -> Iterator[pa.RecordBatch]:
    """Recompute each text's anchors, filter to those in `wanted`, and yield the columns that `describe` builds."""
    for batch in split_batches_by_size(batches):
        parts = []
        for text, target_hashes in zip(batch["text"].to_pylist(), batch["wanted"]):
            words = hash_words(text)
            anchors = minimisers.anchors(words)
            is_target = np.isin(
                anchors.hashes, target_hashes.values.to_numpy(), kind="sort"
            )
            parts.append(
                describe(
                    text,
                    words,
                    Anchors(*[field[is_target] for field in anchors]),
                    minimisers.min_words,
                )
            )
        doc_keys = batch.select(DOC_KEY_COLUMNS).take(
            np.repeat(np.arange(len(parts)), [len(part["anchor"]) for part in parts])
        )
        columns = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        yield pa.record_batch(dict(zip(DOC_KEY_COLUMNS, doc_keys.columns)) | columns)


def _extract_suffixes(
    text: bytes, words: np.ndarray, anchors: Anchors, min_words: int
) -> dict[str, np.ndarray]:
    starts, ends = find_word_bounds(np.frombuffer(text, np.uint8))
    bounds = zip(
        starts[anchors.firsts].tolist(), ends[anchors.lasts + min_words - 1].tolist()
    )
    return {
        "anchor": anchors.hashes,
        "position": anchors.positions,
        "n_left": anchors.positions - anchors.firsts,
        "context": np.array([text[start:end] for start, end in bounds], object),
    }


def _hash_suffix_windows(
    text: bytes, words: np.ndarray, anchors: Anchors, min_words: int
) -> dict[str, np.ndarray]:
    """Return each distinct suffix's concatenated window hashes (`windows`) and occurrence offsets (`starts`)."""
    window_hashes = hash_word_ngrams(words, min_words)
    starts_by_suffix = {}
    for anchor, first, last in zip(
        anchors.hashes.tolist(), anchors.firsts.tolist(), anchors.lasts.tolist()
    ):
        starts_by_suffix.setdefault(
            (anchor, window_hashes[first : last + 1].tobytes()), []
        ).append(first)
    return {
        "anchor": np.array(
            [anchor for anchor, _ in starts_by_suffix], anchors.hashes.dtype
        ),
        "windows": np.array([windows for _, windows in starts_by_suffix], object),
        "starts": np.fromiter(starts_by_suffix.values(), object),
    }


def _sort_and_match(
    table: pa.Table, minimisers: Minimisers
) -> Iterator[pa.RecordBatch]:
    docs, tags, positions, n_left = (
        table[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "position", "n_left")
    )
    max_offset = minimisers.min_words - minimisers.gram_words
    contexts = pc.ascii_split_whitespace(
        table["context"].combine_chunks().view(pa.string())
    )
    lengths = np.diff(contexts.offsets.to_numpy())
    word_ids = np.full((len(docs), max_offset + minimisers.min_words), -1, np.int32)
    flat_indices = _concat_ranges(
        np.arange(len(docs)) * word_ids.shape[1] + max_offset - n_left, lengths
    )
    word_ids.ravel()[flat_indices] = (
        contexts.flatten().dictionary_encode().indices.to_numpy()
    )

    doc_ranks = np.unique(np.column_stack([docs, tags]), axis=0, return_inverse=True)[
        1
    ].ravel()
    shared_mask, later_mask = match_suffixes(word_ids, max_offset, doc_ranks)
    # All windows of an anchor overlap, so they merge into a single span.
    for window_mask, is_later in (
        (shared_mask & ~later_mask, False),
        (later_mask, True),
    ):
        rows = np.flatnonzero(window_mask.any(axis=1))
        starts = positions[rows] - max_offset + window_mask[rows, ::-1].argmax(axis=1)
        ends = positions[rows] - window_mask[rows].argmax(axis=1) + minimisers.min_words
        columns = [docs[rows], tags[rows], starts, ends, np.full(len(rows), is_later)]
        yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "start", "end", "is_later"])


def _match_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Match windows across distinct suffixes and return at most two spans per suffix occurrence."""
    doc_key = F.struct(*DOC_KEY_COLUMNS)
    suffix_keys = ["anchor", "windows"]
    window_index = F.col("place")
    distinct_suffixes = materialize(
        suffixes.groupBy(*suffix_keys)
        .agg(
            F.min(doc_key).alias("first"),
            F.max(doc_key).alias("last"),
            F.count("*").alias("n_copies"),
        )
        .withColumn("suffix", F.monotonically_increasing_id())
    )
    window_indices = F.sequence(
        F.lit(0), (F.length("windows") / HASH_BYTES).cast("int") - 1
    )
    windows = distinct_suffixes.withColumn("place", F.explode(window_indices))
    windows = windows.withColumn(
        "window", F.substring("windows", window_index * HASH_BYTES + 1, HASH_BYTES)
    ).drop("windows")
    window_keys = ["anchor", "window"]
    window_stats = windows.groupBy(*window_keys).agg(
        F.min("first").alias("low"),
        F.max("last").alias("high"),
        F.count("*").alias("n"),
    )
    # A window unique to one distinct suffix can only repeat in duplicates of that suffix, which match in full.
    shared_windows = lookup(
        windows,
        materialize(window_stats.filter("n > 1 and low < high")),
        window_keys,
        counted_in="n",
    )
    later_index = F.when(F.col("low") < F.col("first"), window_index)
    extents = shared_windows.groupBy("suffix").agg(
        F.array(F.min(window_index), F.max(window_index)).alias("shared"),
        F.array(F.min(later_index), F.max(later_index)).alias("later"),
    )
    matched_suffixes = materialize(
        distinct_suffixes.join(extents, "suffix", "left").filter(
            "first < last or shared is not null"
        )
    )

    # All windows of an anchor overlap, so they merge into a single span.
    full_extent = F.array(F.lit(0), F.array_max(window_indices))
    shared_extent = F.when(F.col("first") < F.col("last"), full_extent).otherwise(
        F.col("shared")
    )
    removed_extent = F.when(F.col("first") < doc_key, full_extent).otherwise(
        F.col("later")
    )
    start = F.col("start") + F.col("extent")[0]
    end = F.col("start") + F.col("extent")[1] + min_words
    is_later = F.col("kind") == 1
    return (
        lookup(suffixes, matched_suffixes, suffix_keys, counted_in="n_copies")
        .select(
            *DOC_KEY_COLUMNS,
            "starts",
            F.posexplode(F.array(shared_extent, removed_extent)).alias(
                "kind", "extent"
            ),
        )
        .filter(
            F.col("extent")[0].isNotNull() & (is_later | (F.col("first") == doc_key))
        )
        .withColumn("start", F.explode("starts"))
        .select(
            *DOC_KEY_COLUMNS,
            start.alias("start"),
            end.alias("end"),
            is_later.alias("is_later"),
        )
    )


def _remove_spans(
    data: bytes, repeated: list[int] | None, removed: list[int] | None
) -> tuple:
    text = data.decode(errors="replace")
    if not repeated:
        return text, 0, 0, [], []
    starts, ends = find_word_bounds(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    word_spans = [_merge_spans(repeated), _merge_spans(removed)]
    char_spans = [
        [(starts[first], ends[last - 1]) for first, last in spans]
        for spans in word_spans
    ]
    bounds = [0, *(bound for span in char_spans[1] for bound in span), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining,
        *[sum(last - first for first, last in spans) for spans in word_spans],
        *char_spans,
    )


def _merge_spans(bounds: list[int]) -> list[list[int]]:
    spans: list[list[int]] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
