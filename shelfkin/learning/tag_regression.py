"""Predict a book's mean rating from its tags alone, using ridge regression on TF-IDF weights.

Coefficients are stored as a table with one row per term, so no vocabulary pruning, hashing trick or broadcast is needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.learning.holdout import positive_cells
from shelfkin.learning.term_matrix import TermMatrix
from shelfkin.operators.content_model import ContentModel
from shelfkin.operators.tfidf import Vocabulary
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.sources.store import PendingSnapshot, Snapshot

# Books whose id is a multiple of this still get predictions, but their labels are held out for testing.
TEST_SPLIT_MODULUS = 5


def label_books(
    catalog: DataFrame, ratings: DataFrame, min_raters: int = 5
) -> DataFrame:
    """Return each book's `mean_rating` (null below `min_raters`) and its `subset`: train, test or unlabelled."""
    mean_ratings = (
        positive_cells(ratings)
        .groupBy(F.col("book_id").alias("id"))
        .agg(F.when(F.count("*") >= min_raters, F.avg("rating")).alias("mean_rating"))
    )
    subset = (
        F.when(F.col("mean_rating").isNull(), "unlabelled")
        .when(F.col("id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return catalog.join(mean_ratings, "id", "left").select(
        "id", subset.alias("subset"), "mean_rating"
    )


@dataclass(frozen=True)
class TagRegression:
    """Ridge model. `coefficients` has `(feature, holders, coefficient)` for every term in the training set."""

    vocabulary: Vocabulary
    coefficients: DataFrame
    intercept: float

    @classmethod
    def fit(
        cls,
        model: ContentModel,
        labels: DataFrame,
        reg_param: float = 0.5,
        steps: int = 10,
    ) -> "TagRegression":
        """Fit the model to `(id, mean_rating)` rows. `labels` must not be empty.

        Runs `steps` conjugate gradient iterations on the dual problem. Column `pull` holds each book's dual variable.
        """
        weights = model.vocabulary.weigh(
            materialize(model.catalog.join(labels, "id", "semi")), fitted=True
        )
        weights = materialize(weights.select("id", "feature", "holders", "weight"))
        (intercept,) = labels.agg(F.avg("mean_rating")).first()
        matrix = TermMatrix.of(weights)
        residual = F.col("mean_rating") - intercept
        books = labels.join(matrix.books.select("id", "own"), "id", "left").fillna(
            0.0, "own"
        )
        books = books.select(
            "id",
            "own",
            F.lit(0.0).alias("pull"),
            residual.alias("error"),
            residual.alias("direction"),
        )
        for _ in range(steps):
            books = _descend(books, matrix, reg_param)
        return cls(
            model.vocabulary, _project_onto_terms(books, "pull", weights), intercept
        )

    def predict(self, books: DataFrame) -> DataFrame:
        """Add `predicted` to `(id, tags)` rows with cleaned tags. The books need not be in the training set."""
        scored = books.join(
            _project_onto_books(self.coefficients, self.vocabulary.weigh(books)),
            "id",
            "left",
        )
        return scored.select(
            *books.columns,
            (self.intercept + F.coalesce("effect", F.lit(0.0))).alias("predicted")
        )

    def save(self, folder: str) -> None:
        pending = PendingSnapshot.open(self.coefficients.sparkSession, folder)
        self.vocabulary.save(pending)
        pending.write("coefficients", self.coefficients)
        pending.notes["intercept"] = self.intercept
        pending.publish()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TagRegression":
        snapshot = Snapshot.open(spark, folder)
        return cls(
            Vocabulary.load(snapshot),
            snapshot.read("coefficients"),
            snapshot.notes["intercept"],
        )


def _descend(books: DataFrame, matrix: TermMatrix, reg_param: float) -> DataFrame:
    """Run one conjugate gradient iteration, computing all inner products in the pass that materializes `books`."""
    residual = F.col("error")
    direction = F.col("direction")
    matvec = F.col("change")
    term_coefficients = materialize(
        matrix.shared_with(books.select("id", "direction"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("holders"),
            F.sum(F.col("weight") * direction).alias("coefficient"),
        )
    )
    with_coefficients = lookup(
        matrix.shared, term_coefficients, "feature", counted_in="holders"
    )
    shared_effects = with_coefficients.groupBy("id").agg(
        F.sum(F.col("weight") * F.col("coefficient")).alias("effect")
    )
    effect = F.coalesce("effect", F.lit(0.0)) + F.col("own") * direction
    books, dot_products = materialize_with_metrics(
        books.join(shared_effects, "id", "left").withColumn(
            "change", effect + reg_param * direction
        ),
        error=F.sum(residual * residual),
        curvature=F.sum(direction * matvec),
        change=F.sum(matvec * matvec),
    )
    step_size = (
        dot_products["error"] / dot_products["curvature"]
        if dot_products["curvature"]
        else 0.0
    )
    momentum = (
        max(
            step_size * step_size * dot_products["change"] / dot_products["error"] - 1,
            0.0,
        )
        if dot_products["error"]
        else 0.0
    )
    residual = residual - step_size * matvec
    updated = books.select(
        "id",
        "own",
        F.col("pull") + step_size * direction,
        residual,
        residual + momentum * direction,
    )
    return updated.toDF("id", "own", "pull", "error", "direction")


def _project_onto_terms(books: DataFrame, value: str, weights: DataFrame) -> DataFrame:
    coefficient = F.sum(F.col("weight") * F.col(value)).alias("coefficient")
    return (
        weights.join(books, "id")
        .groupBy("feature")
        .agg(F.max("holders").alias("holders"), coefficient)
    )


def _project_onto_books(coefficients: DataFrame, weights: DataFrame) -> DataFrame:
    # Sum in sorted order so that identical vectors produce bit-identical results.
    products = F.sort_array(F.collect_list(F.col("weight") * F.col("coefficient")))
    effect = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    with_coefficients = lookup(
        weights.select("id", "feature", "weight"),
        coefficients,
        "feature",
        counted_in="holders",
    )
    return with_coefficients.groupBy("id").agg(effect.alias("effect"))
