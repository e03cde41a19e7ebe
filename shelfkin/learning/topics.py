"""Topic modeling of tag words with probabilistic latent semantic analysis (Hofmann, SIGIR 1999).

Topics are stored as a table with one row per word, so every word has its own weights and nothing is broadcast. Each
EM iteration fits every book's topic mixture to the current topics, then computes expected word counts per topic.
Books are hash-partitioned into blocks, so a word's weights and new counts are shuffled per block, not per occurrence.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.operators.tfidf import SINGLE_WORDS, count_terms
from shelfkin.plans.sizing import MAX_TASKS
from shelfkin.plans.skew import top_k_per_key
from shelfkin.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from shelfkin.sources.store import PendingSnapshot, Snapshot

WORD_WEIGHTS = "word_weights"
TOPIC_TERMS = "topic_terms"
BOOK_TOPICS = "book_topics"
TOPIC_MIX_ITERATIONS = 20
TERM_COUNTS_PER_BLOCK = 1 << 20
# Small enough for a chunk's weights to stay in the CPU cache while its mixtures are fitted.
TERM_COUNTS_PER_CHUNK = 1 << 12
# Additive smoothing gives every word a nonzero probability in every topic.
PSEUDO_COUNT = 1e-4


def train_topic_model(
    catalog: DataFrame,
    folder: str,
    k: int = 20,
    terms_per_topic: int = 10,
    steps: int = 12,
) -> Snapshot:
    """Train the model and publish the word-topic weights, each topic's top terms, and each book's topic mixture.

    Every book with at least one word gets a mixture of `k` proportions that sum to 1.
    """
    pending = PendingSnapshot.open(catalog.sparkSession, folder)
    with scratch_scope(catalog.sparkSession):
        postings, n_blocks = _group_into_blocks(
            count_terms(catalog, SINGLE_WORDS).select("id", "term", "occurrences")
        )
        term_totals = postings.groupBy("term").agg(
            F.sum(F.size("ids")).alias("holders"), F.sum("total").alias("total")
        )
        noise = F.transform(
            F.sequence(F.lit(1), F.lit(k)),
            lambda topic: 1 + F.xxhash64("term", topic) / 2.0**63,
        )
        topics = _normalize_topic_weights(
            term_totals.withColumn(
                "n", F.transform(noise, lambda factor: factor * F.col("total"))
            ),
            k,
        )
        agg_exprs = F.sum("holders").alias("holders"), F.array(
            *[F.sum(F.col("n")[topic]) for topic in range(k)]
        ).alias("n")
        for _ in range(steps):
            topics = _normalize_topic_weights(
                _fit_topic_mixtures(postings, n_blocks, topics, k, by_word=True)
                .groupBy("term")
                .agg(*agg_exprs),
                k,
            )

        topics = pending.write(WORD_WEIGHTS, topics)
        weights = topics.select(
            "term", F.posexplode("weights").alias("topic_id", "weight")
        )
        top_terms = top_k_per_key(
            weights, "topic_id", [F.desc("weight"), "term"], terms_per_topic
        )
        pending.write(
            TOPIC_TERMS, top_terms.select("topic_id", "rank", "term", "weight")
        )
        pending.write(
            BOOK_TOPICS,
            _fit_topic_mixtures(postings, n_blocks, topics, k, by_word=False),
        )
    return pending.publish()


def describe_book_topics(snapshot: Snapshot) -> DataFrame:
    """Return each book's full topic mixture as `(id, rank, topic_id, share, topic_terms)`, ranked by descending share."""
    topic_terms = (
        snapshot.read(TOPIC_TERMS)
        .groupBy("topic_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias(
                "topic_terms"
            )
        )
    )
    shares = F.transform(
        "mix",
        lambda share, topic: F.struct(share.alias("share"), topic.alias("topic_id")),
    )
    return (
        snapshot.read(BOOK_TOPICS)
        .select(
            "id", F.posexplode(F.sort_array(shares, asc=False)).alias("index", "topic")
        )
        .select("id", (F.col("index") + 1).alias("rank"), "topic.*")
        .join(F.broadcast(topic_terms), "topic_id")
        .select("id", "rank", "topic_id", "share", "topic_terms")
    )


def _group_into_blocks(term_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return a posting list `(block, term, ids, occurrences, total)` per word and book block, and the block count."""
    parallelism, (term_counts, n_rows) = (
        term_counts.sparkSession.sparkContext.defaultParallelism,
        materialize_with_count(term_counts),
    )
    n_blocks = max(ceil(n_rows / TERM_COUNTS_PER_BLOCK / parallelism), 1) * parallelism
    postings = (
        term_counts.groupBy(
            F.pmod(F.hash("id"), F.lit(n_blocks)).alias("block"), "term"
        )
        .agg(
            F.collect_list(F.struct("id", "occurrences")).alias("uses"),
            F.sum("occurrences").alias("total"),
        )
        .selectExpr(
            "block",
            "term",
            "uses.id as ids",
            "uses.occurrences as occurrences",
            "total",
        )
    )
    return materialize(postings), n_blocks


def _normalize_topic_weights(counts: DataFrame, k: int) -> DataFrame:
    """Smooth and normalize each word's counts `n` into `(term, holders, weights)`, so each topic's weights sum to 1."""
    counts, totals = materialize_with_metrics(
        counts,
        **{
            f"topic_{topic}": F.expr(f"sum(n[{topic}] + {PSEUDO_COUNT})")
            for topic in range(k)
        },
    )
    divisors = F.lit([totals[f"topic_{topic}"] or 1.0 for topic in range(k)])
    weights = F.zip_with(
        "n", divisors, lambda count, total: (count + PSEUDO_COUNT) / total
    )
    return counts.select("term", "holders", weights.alias("weights"))


def _fit_topic_mixtures(
    postings: DataFrame, n_blocks: int, topics: DataFrame, k: int, by_word: bool
) -> DataFrame:
    """Return each book's topic mixture `mix` or, if `by_word`, the expected topic counts `n` per word and block."""

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(matrix) + 1) * k, pa.int32()), matrix.ravel()
        )

    def fit_block(block: pa.Table) -> pa.Table:
        ids, occurrences, weights = (
            block[name].combine_chunks() for name in ("ids", "occurrences", "weights")
        )
        doc_freqs = ids.value_lengths().to_numpy().astype(np.int64)
        ids = ids.flatten().to_numpy()
        weights = weights.flatten().to_numpy().reshape(-1, k)
        book_order = ids.argsort(kind="stable")
        term_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)[book_order]
        occurrences = occurrences.flatten().to_numpy()[book_order]
        book_ids, offsets, sizes = np.unique(
            ids[book_order], return_index=True, return_counts=True
        )
        result = np.zeros((len(doc_freqs if by_word else book_ids), k))
        # Batch books with the same number of distinct words into dense (book, word, topic) arrays.
        for size in np.unique(sizes):
            book_indices = np.flatnonzero(sizes == size)
            for chunk in np.array_split(
                book_indices,
                min(
                    ceil(len(book_indices) * size / TERM_COUNTS_PER_CHUNK),
                    len(book_indices),
                ),
            ):
                positions = offsets[chunk, None] + np.arange(size)
                chunk_weights = weights[term_indices[positions]]
                counts = occurrences[positions]
                mixtures = np.ones((len(chunk), k))
                for _ in range(TOPIC_MIX_ITERATIONS):
                    prev_mixtures = mixtures
                    ratios = counts / np.einsum("bwt,bt->bw", chunk_weights, mixtures)
                    mixtures = prev_mixtures * np.einsum(
                        "bwt,bw->bt", chunk_weights, ratios
                    )
                if by_word:
                    flat_indices = term_indices[positions][:, :, None] * k + np.arange(
                        k
                    )
                    np.add.at(
                        result.reshape(-1),
                        flat_indices.ravel(),
                        (
                            chunk_weights * prev_mixtures[:, None] * ratios[:, :, None]
                        ).ravel(),
                    )
                else:
                    result[chunk] = mixtures / mixtures.sum(axis=1, keepdims=True)
        if by_word:
            return pa.table(
                {
                    "term": block["term"],
                    "holders": doc_freqs,
                    "n": to_list_array(result),
                }
            )
        return pa.table({"id": book_ids, "mix": to_list_array(result)})

    weighted_postings = postings.drop("total").join(topics.drop("holders"), "term")
    schema = (
        "term string, holders long, n array<double>"
        if by_word
        else "id long, mix array<double>"
    )
    return (
        weighted_postings.repartitionById(min(n_blocks, MAX_TASKS), "block")
        .groupBy("block")
        .applyInArrow(fit_block, schema)
    )
