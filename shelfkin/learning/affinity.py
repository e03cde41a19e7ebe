"""Implicit-feedback recommendations, based on which books each user rated and ignoring the rating values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_score
from shelfkin.operators.ratings import CELL_KEY_COLUMNS
from shelfkin.operators.user_recs import (
    DEFAULT_NUM_USER_RECS,
    recommend_from_user_items,
)
from shelfkin.plans.ordering import join_top_n_rows, with_global_row_number
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import materialize, materialize_with_metrics
from shelfkin.similarity.baskets import Baskets
from shelfkin.similarity.lists import top_k_lists, explode_lists
from shelfkin.sources.store import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class AffinityModel:
    """Item-item model: `affinities` lists each book's co-rated neighbors, and `popularity` ranks books by `position`."""

    affinities: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, k: int = 30, shrinkage: float = 10.0
    ) -> "AffinityModel":
        """Score book pairs by the users who rated both.

        Users with many ratings are down-weighted. `shrinkage` is added to every book's rating
        count, so that a chance overlap between two rarely rated books gets a low score.
        """
        user_counts = materialize(
            ratings.groupBy("user_id").agg(F.count("*").alias("n_books"))
        )
        book_counts = materialize(
            ratings.groupBy(F.col("book_id").alias("id")).agg(
                F.count("*").alias("n_cells")
            )
        )
        ratings_with_counts = lookup(
            ratings, user_counts, "user_id", counted_in="n_books"
        )
        values = ratings_with_counts.selectExpr(
            "book_id as id", "user_id as feature", "pow(n_books, -0.25d) as value"
        )
        values = materialize(values, compact=True)
        book_norms = book_counts.withColumn(
            "norm", F.sqrt(F.col("n_cells") + shrinkage)
        )
        affinities = materialize(
            Baskets.prepare(values, book_norms).nearest(k, round_score)
        )
        popularity = with_global_row_number(
            book_counts, [F.desc("n_cells"), "id"]
        ).select("position", F.col("id").alias("rec_id"))
        return cls(affinities, popularity)

    def recommend(
        self, ratings: DataFrame, k: int = DEFAULT_NUM_USER_RECS
    ) -> DataFrame:
        """Recommend `k` unrated books per user. Short lists are backfilled with popular books, scored negatively."""
        user_items = ratings.select(*CELL_KEY_COLUMNS, F.lit(1.0).alias("factor"))
        is_short = F.size("rec_ids") < k
        personalized = recommend_from_user_items(
            user_items, self.affinities, k, round_score
        )
        candidate_limits = ratings.groupBy(F.col("user_id").alias("id")).agg(
            (F.count("*") + k).alias("n_leading")
        )
        rec_lists, metrics = materialize_with_metrics(
            candidate_limits.join(personalized, "id", "left").withColumn(
                "is_short", F.col("rec_ids").isNull() | is_short
            ),
            n_short=F.count_if("is_short"),
        )
        result = rec_lists.filter("not is_short").select(*personalized.columns)
        if metrics["n_short"]:
            short_lists = rec_lists.filter("is_short")
            popular = join_top_n_rows(
                short_lists.select("id", "n_leading"), self.popularity
            )
            unrated = popular.join(
                ratings.select("user_id", "book_id").toDF("id", "rec_id"),
                ["id", "rec_id"],
                "anti",
            )
            backfill = unrated.select("id", "rec_id", -F.col("position"))
            candidates = (
                explode_lists(short_lists)
                .select("id", "rec_id", "score")
                .union(backfill)
            )
            result = result.unionByName(
                top_k_lists(
                    candidates.groupBy("id", "rec_id").agg(
                        F.max("score").alias("score")
                    ),
                    k,
                )
            )
        return explode_lists(result).withColumnRenamed("id", "user_id")

    def save(self, folder: str) -> None:
        pending = PendingSnapshot.open(self.affinities.sparkSession, folder)
        pending.write("affinities", self.affinities)
        pending.write("popularity", self.popularity)
        pending.publish()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AffinityModel":
        snapshot = Snapshot.open(spark, folder)
        return cls(snapshot.read("affinities"), snapshot.read("popularity"))
