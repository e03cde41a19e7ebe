"""Per-user recommendations by weighted voting over the neighbor lists of each user's books."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import Rounding, round_score
from shelfkin.operators.ratings import (
    CELL_KEY_COLUMNS,
    aggregate_interactions,
    drop_null_ids,
)
from shelfkin.plans.skew import lookup
from shelfkin.plans.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)
from shelfkin.similarity.lists import explode_lists, truncate_by_score
from shelfkin.similarity.votes import (
    VOTES_PER_TASK,
    find_skewed_keys,
    packed,
    rank_votes,
)

DEFAULT_NUM_USER_RECS = 10
# Approximate minimum votes per pass. Users are processed in passes, each of which releases its shuffle files.
VOTES_PER_PASS = 1 << 29
# Every pass scans all neighbor lists, so it also needs enough vote rows per list to amortize that scan.
VOTE_ROWS_PER_LIST = 8


def recommend_by_ratings(
    ratings: DataFrame,
    rating_lists: DataFrame,
    k: int = DEFAULT_NUM_USER_RECS,
    votes_per_task: int = VOTES_PER_TASK,
) -> DataFrame:
    """Recommend neighbors of each user's positively rated books, scored by the sum of rating times similarity."""
    user_items = aggregate_interactions(drop_null_ids(ratings)).select(
        *CELL_KEY_COLUMNS, F.col("rating").alias("factor")
    )
    recs = recommend_from_user_items(
        user_items,
        rating_lists,
        k,
        Rounding(8),
        min_votes=1,
        votes_per_task=votes_per_task,
    )
    return explode_lists(recs).withColumnsRenamed(
        {"id": "user_id", "n_votes": "n_seeds"}
    )


def recommend_by_content(
    ratings: DataFrame,
    content_lists: DataFrame,
    k: int = DEFAULT_NUM_USER_RECS,
    votes_per_task: int = VOTES_PER_TASK,
) -> DataFrame:
    """Recommend neighbors of each user's bookmarked books by summed similarity; `because_id` is the top contributor."""
    user_items = drop_null_ids(ratings).select(*CELL_KEY_COLUMNS).distinct()
    user_items = user_items.withColumns(
        {"factor": F.lit(1.0), "source": F.col("book_id")}
    )
    recs = recommend_from_user_items(
        user_items, content_lists, k, round_score, votes_per_task=votes_per_task
    )
    return explode_lists(recs).withColumnsRenamed(
        {"id": "user_id", "source": "because_id"}
    )


def recommend_from_user_items(
    user_items: DataFrame,
    lists: DataFrame,
    k: int,
    rounding: Rounding,
    min_votes: int | None = None,
    votes_per_task: int = VOTES_PER_TASK,
    votes_per_pass: int = VOTES_PER_PASS,
) -> DataFrame:
    """Return the top `k` books per user from distinct rows of `(user_id, book_id, factor)`.

    Each row excludes its own book from the results, so no anti join is needed to remove books the user already has.
    A book with a positive `factor` also votes for its positive-score neighbors.
    """
    lists = truncate_by_score(lists).selectExpr(
        "id as book_id", "size(rec_ids) as length", "rec_ids", "scores"
    )
    lists, metrics = materialize_with_metrics(
        packed(lists), longest=F.max("length"), n_lists=F.count("*")
    )
    user_items, n_vote_rows = materialize_with_count(
        user_items.withColumnRenamed("user_id", "id")
    )
    votes_per_row = (metrics["longest"] or 0) + 1
    has_votes = (F.col("factor") > 0) & F.col("packed").isNotNull()
    skewed_keys = find_skewed_keys(
        user_items.groupBy("id").agg((F.count("*") * votes_per_row).alias("load")),
        votes_per_task,
    )
    n_passes = (
        n_vote_rows
        // max(
            votes_per_pass // votes_per_row, VOTE_ROWS_PER_LIST * metrics["n_lists"], 1
        )
        + 1
    )

    def recommend_for_pass(pass_index: int) -> DataFrame:
        pass_items = user_items.filter(
            F.pmod(F.xxhash64("id"), F.lit(n_passes)) == pass_index
        )
        vote_rows = lookup(
            pass_items, lists.drop("length"), "book_id", "left"
        ).withColumns(
            {
                "packed": F.when(has_votes, F.col("packed")).otherwise(F.lit(b"")),
                "factor": F.when(has_votes, F.col("factor")).otherwise(1.0),
            }
        )
        vote_rows = vote_rows.withColumnRenamed("book_id", "vetoed")
        return rank_votes(
            vote_rows,
            k,
            skewed_keys,
            rounding=rounding,
            min_votes=min_votes,
            skip_self=False,
        )

    if n_passes == 1:
        return recommend_for_pass(0)
    pass_results = [
        materialize_result(user_items.sparkSession, partial(recommend_for_pass, i))
        for i in range(n_passes)
    ]
    return reduce(lambda acc, df: acc.unionByName(df), pass_results)
