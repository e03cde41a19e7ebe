"""Cluster the catalog into themes with spherical k-means on TF-IDF vectors.

Centroids are stored as a table with one row per term, so the vocabulary never has to be truncated or broadcast.
"""

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding
from shelfkin.learning.dense import weighted_sum
from shelfkin.learning.term_matrix import TermMatrix
from shelfkin.operators.content_model import ContentModel
from shelfkin.operators.tfidf import Vocabulary
from shelfkin.plans.sizing import repartition_for_compute
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.sources.store import PendingSnapshot, Snapshot

# Round before comparing, so that floating-point summation order cannot put identical vectors in different clusters.
_round_similarity = Rounding(9)


@dataclass(frozen=True)
class Themes:
    """K-means model. `centres` has `(feature, centre)`: each term's weights in the `k` unit-length centroids."""

    vocabulary: Vocabulary
    centres: DataFrame
    k: int

    @classmethod
    def fit(
        cls,
        model: ContentModel,
        k: int = 20,
        max_steps: int = 15,
        settled: float = 0.97,
    ) -> tuple["Themes", DataFrame]:
        """Return the fitted model and the cluster assignments `(id, cluster_id, similarity)`.

        Converges once at least the `settled` fraction of books is already assigned to its nearest centroid.
        If that takes more than `max_steps` iterations, a warning reports the fraction reached.
        """
        term_hash = F.xxhash64("term").alias("label")
        weights = materialize(
            model.weights.select("id", "feature", "holders", "weight", term_hash)
        )
        matrix = TermMatrix.of(weights)
        assignments = materialize(_initialize_clusters(weights, k))
        for _ in range(max_steps):
            assignments = materialize(
                assignments.join(matrix.books.select("id", "own"), "id")
            )
            centroids, lengths = _compute_shared_centroids(matrix, assignments, k)
            scored, metrics = materialize_with_metrics(
                _score_cluster_members(matrix, assignments, centroids, lengths),
                at_home=F.avg((F.col("nearest") == F.col("cluster_id")).cast("int")),
            )
            if metrics["at_home"] is None or metrics["at_home"] >= settled:
                break
            assignments = scored.select("id", F.col("nearest").alias("cluster_id"))
        else:
            warnings.warn(
                f"After {max_steps} steps only {metrics['at_home']:.1%} of the books have settled."
            )
        singleton_terms = weights.filter(F.col("holders") == 1).join(scored, "id")
        components = [
            F.when(F.col("cluster_id") == cluster_id, F.col("weight")).otherwise(0.0)
            for cluster_id in range(k)
        ]
        centroids = centroids.select("feature", "centre").union(
            singleton_terms.select(
                "feature", _normalize_components(components, lengths)
            )
        )
        return cls(model.vocabulary, centroids, k), scored.select(
            "id", "cluster_id", "similarity"
        )

    def assign(self, books: DataFrame) -> DataFrame:
        """Assign `(id, tags)` rows with cleaned tags to the nearest cluster. Books with no known term are dropped."""
        weights = self.vocabulary.weigh(books).select("id", "feature", "weight")
        return _with_nearest_centroid(
            _compute_centroid_similarities(
                lookup(weights, self.centres, "feature"), self.k
            )
        ).select(
            "id",
            F.col("nearest").alias("cluster_id"),
            F.get("similarities", "nearest").alias("similarity"),
        )

    def save(self, folder: str) -> None:
        pending = PendingSnapshot.open(self.centres.sparkSession, folder)
        self.vocabulary.save(pending)
        pending.write("centres", self.centres)
        pending.notes["n_themes"] = self.k
        pending.publish()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Themes":
        snapshot = Snapshot.open(spark, folder)
        return cls(
            Vocabulary.load(snapshot),
            snapshot.read("centres"),
            snapshot.notes["n_themes"],
        )


def _compute_centroid_similarities(entries: DataFrame, k: int) -> DataFrame:
    # Repartition before aggregating: repeated centroid arrays compress well in a shuffle, unlike distinct partial sums.
    entries = repartition_for_compute(entries.select("id", "weight", "centre"), "id")
    return entries.groupBy("id").agg(
        weighted_sum("centre", "weight", k).alias("similarities")
    )


def _with_nearest_centroid(books: DataFrame) -> DataFrame:
    return (
        books.withColumn(
            "rounded",
            F.transform("similarities", lambda value: _round_similarity(value)),
        )
        .withColumn(
            "nearest",
            F.array_position("rounded", F.array_max("rounded")).cast("int") - 1,
        )
        .drop("rounded")
    )


def _score_cluster_members(
    matrix: TermMatrix,
    assignments: DataFrame,
    centroids: DataFrame,
    lengths: list[float],
) -> DataFrame:
    """Add each book's `similarity` to its assigned centroid, and its `nearest` centroid.

    Terms that occur in only one book contribute only to that book's assigned centroid.
    """
    shared_similarities = _compute_centroid_similarities(
        lookup(matrix.shared, centroids, "feature", counted_in="holders"), len(lengths)
    )

    def total_similarity(norm: Column, cluster_id: Column) -> Column:
        singleton_similarity = F.when(
            F.col("cluster_id") == cluster_id, F.col("own") / norm
        ).otherwise(0.0)
        return (
            F.coalesce(F.get("similarities", cluster_id), F.lit(0.0))
            + singleton_similarity
        )

    scored = assignments.join(shared_similarities, "id", "left").withColumn(
        "similarities", F.transform(F.lit(lengths), total_similarity)
    )
    return _with_nearest_centroid(scored).selectExpr(
        "id", "cluster_id", "similarities[cluster_id] as similarity", "nearest"
    )


def _initialize_clusters(weights: DataFrame, k: int) -> DataFrame:
    """Seed clusters by hashing the term that makes each book most similar to the catalog, usually its genre."""
    shared_terms = weights.filter(F.col("holders") > 1)
    singleton_terms = weights.filter(F.col("holders") == 1)
    term_totals = materialize(
        shared_terms.groupBy("feature").agg(F.sum("weight").alias("mass"))
    )
    contribution = _round_similarity(
        F.col("weight") * (F.col("mass") - F.col("weight"))
    )
    top_term_hash = F.max(F.struct(contribution, "label"))["label"]
    entries = lookup(shared_terms, term_totals, "feature").unionByName(
        singleton_terms.withColumn("mass", F.col("weight"))
    )
    return entries.groupBy("id").agg(
        F.pmod(top_term_hash, k).cast("int").alias("cluster_id")
    )


def _compute_shared_centroids(
    matrix: TermMatrix, assignments: DataFrame, k: int
) -> tuple[DataFrame, list[float]]:
    """Return the normalized centroid rows for shared terms, and the L2 norms (over all terms) used to scale them."""
    cluster_sums = [
        F.expr(f"sum(if(cluster_id = {cluster_id}, weight, 0d))")
        for cluster_id in range(k)
    ]
    totals, shared_squares = materialize_with_metrics(
        matrix.shared_with(assignments.select("id", "cluster_id"))
        .groupBy("feature")
        .agg(F.count("*").alias("holders"), F.array(*cluster_sums).alias("centre")),
        **{
            f"theme_{cluster_id}": F.expr(
                f"sum(centre[{cluster_id}] * centre[{cluster_id}])"
            )
            for cluster_id in range(k)
        },
    )
    singleton_squares = dict(assignments.groupBy("cluster_id").sum("own").collect())
    lengths = [
        (
            (shared_squares[f"theme_{cluster_id}"] or 0.0)
            + singleton_squares.get(cluster_id, 0.0)
        )
        ** 0.5
        or 1.0
        for cluster_id in range(k)
    ]
    return (
        totals.withColumn(
            "centre",
            _normalize_components(
                [F.col("centre")[cluster_id] for cluster_id in range(k)], lengths
            ),
        ),
        lengths,
    )


def _normalize_components(parts: list[Column], lengths: list[float]) -> Column:
    return F.array(*[component / norm for component, norm in zip(parts, lengths)])
