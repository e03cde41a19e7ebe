"""Rating prediction by matrix factorization: mean + user bias + book bias + dot(user factors, book factors).

Implements alternating least squares (ALS) with DataFrames. The normal equations of each user and book are plain sums,
which Spark pre-aggregates. MLlib's ALS has no bias terms and would send all ratings of a popular book to one task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.learning.dense import dot
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize
from shelfkin.sources.store import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class FactorSettings:
    rank: int = 4
    sweeps: int = 3
    bias_penalty: float = 2.5
    factor_penalty: float = 15.0


@dataclass(frozen=True)
class FactorModel:
    """Biased ALS model. `users` and `books` each have a `profile` array: a bias followed by `rank` latent factors."""

    users: DataFrame
    books: DataFrame
    rank: int
    mean: float
    lowest: float
    highest: float

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        mean, min_rating, max_rating = (
            ratings.agg(F.avg("rating"), F.min("rating"), F.max("rating"))
            .fillna(0.0)
            .first()
        )
        centered = ratings.withColumn("rating", F.col("rating") - mean)
        initial_factors = [
            F.xxhash64("user_id", F.lit(index)) / 2.0**64
            for index in range(settings.rank)
        ]
        user_factors = materialize(
            ratings.groupBy("user_id").agg(
                F.array(F.lit(0.0), *initial_factors).alias("profile")
            )
        )
        for _ in range(settings.sweeps):
            book_factors = _solve_factors(
                lookup(centered, user_factors, "user_id"), "book_id", settings
            )
            user_factors = _solve_factors(
                lookup(centered, book_factors, "book_id"), "user_id", settings
            )
        return cls(
            user_factors, book_factors, settings.rank, mean, min_rating, max_rating
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` to `(user_id, book_id)` rows. Unknown users and books get zero bias and zero factors."""
        with_user_factors = lookup(
            pairs, self.users.toDF("user_id", "tastes"), "user_id", "left"
        )
        with_factors = lookup(
            with_user_factors, self.books.toDF("book_id", "traits"), "book_id", "left"
        )
        components = (
            F.get("tastes", 0),
            F.get("traits", 0),
            dot("tastes", "traits", range(1, self.rank + 1)),
        )
        prediction = sum(
            (F.coalesce(component, F.lit(0.0)) for component in components),
            F.lit(self.mean),
        )
        clipped = F.least(
            F.greatest(prediction, F.lit(self.lowest)), F.lit(self.highest)
        )
        return with_factors.select(*pairs.columns, clipped.alias("predicted"))

    def save(self, folder: str) -> None:
        pending = PendingSnapshot.open(self.users.sparkSession, folder)
        pending.write("user_profiles", self.users)
        pending.write("book_profiles", self.books)
        pending.notes["factors"] = {
            "rank": self.rank,
            "mean": self.mean,
            "lowest": self.lowest,
            "highest": self.highest,
        }
        pending.publish()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        snapshot = Snapshot.open(spark, folder)
        return cls(
            snapshot.read("user_profiles"),
            snapshot.read("book_profiles"),
            **snapshot.notes["factors"],
        )


def _solve_factors(
    ratings: DataFrame, key_col: str, settings: FactorSettings
) -> DataFrame:
    """Solve one ridge regression per `key_col` value, given ratings joined to the fixed side's `profile`."""
    n_params = settings.rank + 1
    feature_exprs = ["1d", *[f"profile[{index}]" for index in range(1, n_params)]]
    row_indices, col_indices = np.triu_indices(n_params)
    sum_exprs = [
        f"sum({feature_exprs[i]} * {feature_exprs[j]})"
        for i, j in zip(row_indices, col_indices)
    ]
    sum_exprs += [
        f"sum({feature} * (rating - profile[0]))" for feature in feature_exprs
    ]
    regularization = np.diag(
        [settings.bias_penalty, *[settings.factor_penalty] * settings.rank]
    )

    @F.arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        totals = equations.flatten().to_numpy().reshape(-1, len(row_indices) + n_params)
        gram_matrices = np.empty((len(totals), n_params, n_params))
        gram_matrices[:, row_indices, col_indices] = gram_matrices[
            :, col_indices, row_indices
        ] = totals[:, :-n_params]
        solutions = np.linalg.solve(
            gram_matrices + regularization, totals[:, -n_params:, None]
        )
        return pa.FixedSizeListArray.from_arrays(solutions.ravel(), n_params).cast(
            pa.list_(pa.float64())
        )

    equations = ratings.groupBy(key_col).agg(
        F.expr(f"array({', '.join(sum_exprs)})").alias("equations")
    )
    return materialize(equations.select(key_col, solve("equations").alias("profile")))
