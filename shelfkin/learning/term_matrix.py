"""Sparse matrix of catalog term weights, laid out for repeated multiplication in iterative algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.plans.workspace import materialize


@dataclass(frozen=True)
class TermMatrix:
    """Book-term matrix that avoids shuffling singleton terms, which occur in one book and make up most of the vocabulary.

    `shared` has the entries of all other terms. `books` has the same entries as one `(id, own, features, weights)`
    row per book, where `own` is the sum of squared weights of the book's singleton terms.
    """

    shared: DataFrame
    books: DataFrame

    @classmethod
    def of(cls, weights: DataFrame) -> "TermMatrix":
        """Build the matrix from a materialized table of `(id, feature, holders, weight)`."""
        is_shared = F.col("holders") > 1
        books = weights.groupBy("id").agg(
            F.sum(
                F.when(is_shared, 0.0).otherwise(F.col("weight") * F.col("weight"))
            ).alias("own"),
            F.collect_list(F.when(is_shared, F.struct("feature", "weight"))).alias(
                "cells"
            ),
        )
        books = books.selectExpr(
            "id", "own", "cells.feature as features", "cells.weight as weights"
        )
        return cls(
            weights.filter(is_shared).select("id", "feature", "weight"),
            materialize(books),
        )

    def shared_with(self, book_values: DataFrame) -> DataFrame:
        """Join the shared-term entries to `book_values`, which must have one row per id."""
        entries = F.inline(F.arrays_zip("features", "weights")).alias(
            "feature", "weight"
        )
        return (
            self.books.drop("own")
            .join(book_values, "id")
            .select(*book_values.columns, entries)
        )
