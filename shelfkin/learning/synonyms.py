"""Tag synonym detection: find words that appear in similar contexts but rarely co-occur.

A word's contexts are the other words in its books, plus those books' neighbors by rating similarity. Each word is
represented as a vector of positive pointwise mutual information (PPMI) over all contexts. Nearest neighbors come from
the rating model's exact cosine search, which supports vectors of any dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_score
from shelfkin.operators.tfidf import SINGLE_WORDS, count_terms
from shelfkin.plans.ordering import with_global_row_number
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity.baskets import Baskets
from shelfkin.similarity.lists import explode_related

# Raising context counts to this power keeps rare contexts from dominating (Levy, Goldberg and Dagan, 2015).
CONTEXT_SMOOTHING = 0.75
# Words that co-occur in more than this fraction of the rarer word's books are collocations, not synonyms.
MAX_COOCCURRENCE_RATIO = 0.5


def find_tag_synonyms(
    catalog: DataFrame, rating_lists: DataFrame, k: int = 5
) -> DataFrame:
    """Return `(term, rank, synonym, similarity, n_together)`: each word's `k` nearest words, excluding collocations.

    No minimum word frequency is applied. `n_together` is the number of books that contain both words.
    """
    book_terms = materialize(
        count_terms(catalog, SINGLE_WORDS).select(F.col("id").alias("book"), "term")
    )
    vocabulary = with_global_row_number(
        book_terms.groupBy("term").agg(F.count("*").alias("n_books")), ["term"]
    )
    vocabulary = materialize(vocabulary.withColumnRenamed("position", "id"))
    indexed_terms = repartition_for_compute(
        lookup(book_terms, vocabulary, "term", counted_in="n_books"), "book"
    )
    terms_by_book = materialize(
        indexed_terms.groupBy("book").agg(
            F.collect_list(F.struct("id", "n_books")).alias("words")
        )
    )
    cooccurrences = materialize(
        terms_by_book.select(F.inline("words"), "words")
        .select("id", "n_books", F.inline("words").alias("rec_id", "rec_books"))
        .filter("id != rec_id")
        .groupBy("id", "rec_id")
        .agg(
            F.count("*").alias("n_together"),
            F.min(F.least("n_books", "rec_books")).alias("n_rarer"),
        )
    )
    neighbor_contexts = (
        terms_by_book.join(
            rating_lists.select(F.col("id").alias("book"), "rec_ids"), "book"
        )
        .select(F.explode("words.id").alias("id"), "rec_ids")
        .select("id", F.explode("rec_ids").alias("book"))
        .groupBy("id", F.xxhash64("book").alias("feature"))
        .count()
    )
    ppmi = _compute_positive_pmi(
        materialize(neighbor_contexts.union(cooccurrences.drop("n_rarer")))
    )
    norms = ppmi.groupBy("id").agg(
        F.count("*").alias("n_cells"), F.sqrt(F.sum(F.col("value") ** 2)).alias("norm")
    )
    collocations = cooccurrences.filter(
        F.col("n_together") > MAX_COOCCURRENCE_RATIO * F.col("n_rarer")
    )
    neighbor_lists = Baskets.prepare(ppmi, materialize(norms)).nearest(
        k, round_score, excluded=collocations
    )

    pairs = (
        materialize(explode_related(neighbor_lists))
        .join(cooccurrences, ["id", "rec_id"], "left")
        .fillna(0, "n_together")
    )
    synonyms = lookup(
        pairs.join(vocabulary, "id"),
        vocabulary.selectExpr("id as rec_id", "term as synonym"),
        "rec_id",
    )
    return synonyms.select(
        "term", "rank", "synonym", F.col("score").alias("similarity"), "n_together"
    )


def _compute_positive_pmi(context_counts: DataFrame) -> DataFrame:
    """Convert counts per `(id, feature)` to a PMI `value`, keeping only positive values."""
    word_totals = materialize(
        context_counts.groupBy("id").agg(F.sum("count").alias("word_total"))
    )
    context_totals, metrics = materialize_with_metrics(
        context_counts.groupBy("feature").agg(
            F.pow(F.sum("count"), CONTEXT_SMOOTHING).alias("context_total")
        ),
        total=F.sum("context_total"),
    )
    pmi = F.log(
        F.col("count")
        * (metrics["total"] or 0.0)
        / (F.col("word_total") * F.col("context_total"))
    )
    with_totals = lookup(
        lookup(context_counts, word_totals, "id"), context_totals, "feature"
    )
    return materialize(
        with_totals.select("id", "feature", pmi.alias("value")).filter("value > 0")
    )
