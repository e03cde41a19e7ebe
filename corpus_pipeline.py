"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
complete document rows. See the operators' docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfkin.llm.exact_dedup import drop_exact_duplicates
from shelfkin.llm.language import LanguageModel, filter_by_language
from shelfkin.llm.mixing import SourceMixture, cycling_weights
from shelfkin.llm.queries import (
    SOURCE_WEIGHTS,
    load_default_tokenizer,
    is_held_out,
    read_documents,
    compute_token_digests,
)
from shelfkin.llm.simhash import drop_near_duplicates
from shelfkin.plans.workspace import materialize_result


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as one trained language."""
    return filter_by_language(docs, LanguageModel.fit(docs.filter(~is_held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, keeping its id, so every source meets its target share of words."""
    return SourceMixture(docs, cycling_weights(SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes."""
    return compute_token_digests(docs, load_default_tokenizer(), with_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, lambda: stage(spark, docs, sf_dir))
    return docs
