"""Ready-made corpus jobs over a data folder with `documents.parquet` and `pages.parquet`.

They run the operators with their production settings and report digests in place of long outputs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.llm.bpe import Tokenizer, encode_documents
from shelfkin.llm.exact_dedup import find_duplicate_groups
from shelfkin.llm.language import LanguageModel
from shelfkin.llm.mixing import SourceMixture, cycling_weights
from shelfkin.llm.page_diff import extract_main_text
from shelfkin.llm.passage_dedup import dedup_passages
from shelfkin.llm.secret_scan import BASE_RULES, find_secrets
from shelfkin.llm.simhash import find_simhash_components
from shelfkin.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)

# DuckDB SQL equivalent of `exact_dedup`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def load_default_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer.from_file(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def is_held_out() -> Column:
    """Return a predicate that holds out a third of the documents, by id hash, for evaluating the language model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def compute_token_digests(
    docs: DataFrame, tokenizer: Tokenizer, with_ids: bool = False
) -> DataFrame:
    """Encode and decode each text, and return the token count and digests of the token ids and decoded bytes."""
    return encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *(["ids"] if with_ids else []),
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near-duplicates."""
    components = find_simhash_components(read_documents(spark, sf_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, sf_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    predictions = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.prediction(spark).alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_duplicate_groups(read_documents(spark, sf_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the URL of the page it was diffed against."""
    texts = extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "partner_url",
        "n_shared_lines",
        "n_marked_lines",
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's passages of 50 or more words shared with other documents, and its deduplicated text."""
    return dedup_passages(read_documents(spark, sf_dir)).withColumn(
        "has_repeats", F.col("repeated_words") > 0
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mixture the same size as the corpus."""
    plan = SourceMixture(
        read_documents(spark, sf_dir), cycling_weights(SOURCE_WEIGHTS)
    ).plan()
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return compute_token_digests(
        read_documents(spark, sf_dir), load_default_tokenizer()
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
