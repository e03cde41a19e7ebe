"""Test corpora and reference helpers. All text here is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder

SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "to", "na"],
    "bb": ["sch", "ung", "ver", "ei", "keit", "ü"],
    "cc": ["ли", "ко", "ст", "ра", "но", "ж"],
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row doc tag digest content salt rank count copy copies size fingerprint id key ids score c0".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"changed{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000, "bb")
    return [
        (1, base_text, "aa", "web"),
        (1, base_text, "aa", "web"),
        (1, base_text, None, "books"),
        (1, generate_text(3, 70), "aa", "web"),
        (None, base_text.replace(" ", " \t\n", 5), "aa", None),
        (None, generate_text(4, 60, "cc"), "cc", "web"),
        (None, None, None, None),
        (None, None, None, None),
        (-5, "", "aa", "web"),
        (2, " \n ", "bb", ""),
        (3, "1234 !? 56", "bb", "books"),
        (4, long_text, "bb", "books"),
        (5, replace_words(long_text, 17), None, None),
        (6, "Ünï cödé 😀 \x00 x y", "cc", "é"),
        (2**63 - 1, generate_text(5, 90, "cc"), "cc", "web"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples, filling omitted lang and source values with nulls."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(padded, SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("with.dot")
    )


def sample(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_folder('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def shingles(text: str | None, length: int) -> list[str]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return [
        " ".join(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def label_components(
    items: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> list[int]:
    """Label each item with its connected component by brute-force pairwise comparison."""
    labels = {item: index for index, item in enumerate(dict.fromkeys(items))}
    for left, right in combinations(list(labels), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            labels = {
                item: labels[left] if label == labels[right] else label
                for item, label in labels.items()
            }
    return [labels[item] for item in items]


def min_id_per_label(
    ids: Sequence[int | None], labels: Sequence[Hashable]
) -> list[int | None]:
    """Return, for each row, the minimum non-null ID among rows with the same label."""
    indexed_ids = sorted(
        ((doc_id, index) for index, doc_id in enumerate(ids) if doc_id is not None),
        reverse=True,
    )
    min_ids = {labels[index]: doc_id for doc_id, index in indexed_ids}
    return [min_ids.get(label) for label in labels]
