"""TF-IDF vectors over the word n-grams of cleaned tags."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.functions.text import STOP_WORDS, tokenize
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import TableWriter, write_scratch
from shelfkin.similarity.vectors import feature_statistics
from shelfkin.sources.store import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class TermSettings:
    """Term extraction settings. A term is an n-gram of 1 to `max_words` tokens, built after stop word removal."""

    max_words: int = 3
    stop_words: tuple[str, ...] = STOP_WORDS


SINGLE_WORDS = TermSettings(max_words=1)
_SEARCH_COLUMNS = ("feature", "holders", "family", "raw_weight", "raw_norm")


def count_terms(texts: DataFrame, settings: TermSettings = TermSettings()) -> DataFrame:
    """Return term frequencies `(id, term, n_words, occurrences)` from one `(id, tags)` row per document."""
    start = F.col("start")
    ngram_size = F.col("n_words")
    words = [
        F.when(ngram_size > offset, F.get("tokens", start + offset))
        for offset in range(settings.max_words)
    ]
    # Partition by id so that the count, and later the norm, run without shuffling the exploded terms.
    return (
        repartition_for_compute(texts.select("id", "tags"), "id")
        .select("id", tokenize(F.col("tags"), settings.stop_words).alias("tokens"))
        .select("id", "tokens", F.posexplode_outer("tokens").alias("start", "token"))
        .withColumn(
            "n_words", F.explode(F.sequence(F.lit(1), F.lit(settings.max_words)))
        )
        .filter(start + ngram_size <= F.size("tokens"))
        .groupBy("id", F.concat_ws(" ", *words).alias("term"), "n_words")
        .agg(F.count("*").alias("occurrences"))
    )


def smoothed_idf(doc_freq: Column, n_books: int) -> Column:
    """Return the inverse document frequency, smoothed as if one extra book contained every term. Always at least 1."""
    return F.log((1 + n_books) / (1 + doc_freq)) + 1


def _with_raw_weights(term_counts: DataFrame) -> DataFrame:
    raw_weight = F.col("raw_weight")
    # A deterministic summation order gives identical documents bit-identical weights.
    doc_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("holders"), F.desc("feature"), raw_weight)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weighted = term_counts.withColumn("raw_weight", F.col("occurrences") * F.col("idf"))
    return weighted.withColumn(
        "raw_norm", F.sqrt(F.sum(raw_weight * raw_weight).over(doc_window))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A catalog's TF-IDF vocabulary. `terms` has one row `(term, holders, family, idf, feature)` per term.

    `holders` is the document frequency, and `feature` is a surrogate key that is only meaningful within this table.
    """

    terms: DataFrame
    settings: TermSettings

    @classmethod
    def fit(
        cls,
        catalog: DataFrame,
        settings: TermSettings,
        write: TableWriter = write_scratch,
    ) -> "Vocabulary":
        terms = (
            count_terms(catalog, settings).groupBy("term").agg(*feature_statistics())
        )
        idf = smoothed_idf(F.col("holders"), catalog.count())
        indexed_terms = terms.withColumns(
            {"idf": idf, "feature": F.monotonically_increasing_id()}
        )
        return cls(write("vocabulary", indexed_terms, compact=True), settings)

    def weigh(self, texts: DataFrame, fitted: bool = False) -> DataFrame:
        """Return an L2-normalized TF-IDF vector for each cleaned `(id, tags)` row, dropping out-of-vocabulary terms.

        Set `fitted` if the vocabulary was fitted on these texts, so its document frequencies identify the hot keys.
        Each `weight` is its `raw_weight` divided by the document's `raw_norm`.
        """
        known_terms = lookup(
            count_terms(texts, self.settings),
            self.terms,
            "term",
            counted_in="holders" if fitted else None,
        )
        weight = (F.col("raw_weight") / F.col("raw_norm")).alias("weight")
        return _with_raw_weights(known_terms).select(
            "id", "term", "n_words", weight, *_SEARCH_COLUMNS
        )

    def weigh_shared(self, catalog: DataFrame) -> DataFrame:
        """Compute weights for the catalog this vocabulary was fitted on, keeping only terms found in multiple books.

        Most terms occur in a single book. They contribute to the norms but all have the same IDF, so need no lookup.
        """
        shared_terms = self.terms.filter(F.col("holders") > 1)
        counts = lookup(
            count_terms(catalog, self.settings), shared_terms, "term", "left", "holders"
        )
        counts = counts.withColumn(
            "idf", F.coalesce("idf", smoothed_idf(F.lit(1), catalog.count()))
        )
        return (
            _with_raw_weights(counts)
            .filter(F.col("holders").isNotNull())
            .select("id", *_SEARCH_COLUMNS)
        )

    def save(self, snapshot: PendingSnapshot) -> None:
        snapshot.write("vocabulary", self.terms)
        self.note_settings(snapshot)

    def note_settings(self, snapshot: PendingSnapshot) -> None:
        snapshot.notes["terms"] = asdict(self.settings)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Vocabulary":
        terms = snapshot.read("vocabulary")
        saved_settings = snapshot.notes["terms"]
        return cls(
            terms,
            TermSettings(
                saved_settings["max_words"], tuple(saved_settings["stop_words"])
            ),
        )
