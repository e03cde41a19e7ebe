"""Item-based collaborative filtering: cosine similarity between the books' rating vectors over all users.

As in the content model, neighbor lists store cosine similarities in `scores`. Distance is 1 minus the score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_rating_cosine, round_score
from shelfkin.operators.ratings import compute_book_norms, rating_cells
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import TableWriter, materialize, write_scratch
from shelfkin.similarity.baskets import Baskets, BasketConfig
from shelfkin.similarity.lists import explode_lists, truncate_by_score
from shelfkin.similarity.shards import ShortlistConfig

N_RATING_NEIGHBORS = 9
# The approximate search targets recall only for entries at or above this score.
STRONG_SCORE_THRESHOLD = 0.1
# A mean-centered vector with a smaller norm is floating-point noise.
MIN_CENTERED_NORM = 1e-9


def score_to_distance(score: Column) -> Column:
    return round_score(1 - score)


def to_distance_entries(neighbor_lists: DataFrame) -> DataFrame:
    """Explode rating neighbor lists into rows of `(book_id, rank, rec_id, distance)`."""
    return explode_lists(neighbor_lists).select(
        F.col("id").alias("book_id"),
        "rank",
        "rec_id",
        score_to_distance(F.col("score")).alias("distance"),
    )


@dataclass(frozen=True)
class RatingModel:
    """The rating matrix `cells` and the per-book vector `norms`."""

    cells: DataFrame
    norms: DataFrame
    saved_lists: DataFrame | None = None

    @classmethod
    def fit(
        cls, ratings: DataFrame, write: TableWriter = write_scratch
    ) -> "RatingModel":
        return cls.from_cells(
            write("cells", rating_cells(ratings).drop("seq"), compact=True), write
        )

    @classmethod
    def from_cells(
        cls, cells: DataFrame, write: TableWriter = write_scratch
    ) -> "RatingModel":
        return cls(cells, write("norms", compute_book_norms(cells)))

    @property
    def ids(self) -> DataFrame:
        return self.norms.select(F.col("book_id").alias("id"))

    def baskets(
        self,
        of: DataFrame | None = None,
        among: DataFrame | None = None,
        sizes: BasketConfig = BasketConfig(),
    ) -> Baskets:
        """Prepare a search for distinct query ids `of` over distinct candidate ids `among` (default: all books)."""
        return Baskets.prepare(self.values(), self.vectors(), of, among, sizes)

    def neighbors(
        self,
        k: int = N_RATING_NEIGHBORS,
        pad: bool = True,
        of: DataFrame | None = None,
        among: DataFrame | None = None,
        sizes: BasketConfig = BasketConfig(),
    ) -> DataFrame:
        """Return each book's `k` nearest neighbors: any book with `pad`, otherwise only those scoring above 0."""
        baskets = self.baskets(of, among, sizes)
        if pad:
            return baskets.nearest_padded(k, round_rating_cosine)
        return truncate_by_score(baskets.nearest(k, round_rating_cosine))

    def served_lists(self, of: DataFrame | None = None) -> DataFrame:
        """Return the saved lists if present, otherwise compute them for the distinct ids in `of` (default: all)."""
        return self.neighbors(of=of) if self.saved_lists is None else self.saved_lists

    def strong_neighbors(
        self,
        k: int = N_RATING_NEIGHBORS,
        min_score: float = 0.05,
        sizes: BasketConfig = BasketConfig(),
    ) -> DataFrame:
        """Find most neighbors scoring at least `min_score`, with exact scores, at a lower cost for heavy users.

        A heavy user generates candidates only from the books that user contributes most to, and each book's top
        candidates are then rescored exactly. Every shard checks recall against an exact search on a sample of its
        books, and generates more candidates if needed.
        """
        shortlist_config = ShortlistConfig(
            strong_score=max(min_score, STRONG_SCORE_THRESHOLD), shortlist=11 * k
        )
        lists = self.baskets(sizes=sizes).nearest(
            k, round_rating_cosine, min_score=min_score, shortcut=shortlist_config
        )
        return truncate_by_score(lists, min_score)

    def distances(
        self, of: DataFrame, sizes: BasketConfig = BasketConfig()
    ) -> DataFrame:
        """Return the distance from each of the distinct ids in `of` to every book with a common rater."""
        return (
            self.baskets(of, sizes=sizes)
            .pair_scores()
            .select(
                F.col("id").alias("book_id"),
                "rec_id",
                F.col("n_votes").alias("common_raters"),
                score_to_distance(F.col("score")).alias("distance"),
            )
        )

    def centered_neighbors(
        self,
        k: int = N_RATING_NEIGHBORS,
        min_common_raters: int = 3,
        sizes: BasketConfig = BasketConfig(),
    ) -> DataFrame:
        """Return neighbors by adjusted cosine similarity (user means subtracted); `n_votes` counts common raters."""
        values = self.values()
        user_means = materialize(
            values.groupBy("feature").agg(F.avg("value").alias("mean"))
        )
        centered = materialize(
            lookup(values, user_means, "feature").selectExpr(
                "id", "feature", "value - mean as value"
            )
        )
        books = materialize(
            centered.groupBy("id")
            .agg(
                F.count("*").alias("n_cells"),
                F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
            )
            .filter(
                (F.col("norm") >= MIN_CENTERED_NORM)
                & (F.col("n_cells") >= min_common_raters)
            )
        )
        return truncate_by_score(
            Baskets.prepare(centered, books, sizes=sizes).nearest(
                k, round_score, min_common_raters
            )
        )

    def vectors(self) -> DataFrame:
        """Return per-book statistics in the similarity search schema `(id, n_cells, norm)`."""
        return self.norms.selectExpr("book_id as id", "n_raters as n_cells", "norm")

    def values(self) -> DataFrame:
        """Return the non-zero cells in the similarity search schema `(id, feature, value)`."""
        nonzero_cells = self.cells.filter(F.col("rating") != 0)
        return nonzero_cells.selectExpr(
            "book_id as id", "user_id as feature", "rating as value"
        )
