"""Neighbor lists that combine the content and rating models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.numbers import round_score
from shelfkin.similarity.lists import id_array_literal, truncate_by_score
from shelfkin.similarity.votes import packed, unpack_lists


def join_neighbor_lists(how: str, **lists_by_name: DataFrame) -> DataFrame:
    """Join two neighbor list tables on `id` as `<name>_ids` and `<name>_scores`. Missing id arrays become empty."""
    left, right = (
        df.select(
            "id",
            F.col("rec_ids").alias(f"{name}_ids"),
            F.col("scores").alias(f"{name}_scores"),
        )
        for name, df in lists_by_name.items()
    )
    return left.join(right.hint("merge"), "id", how).withColumns(
        {
            f"{name}_ids": F.coalesce(f"{name}_ids", id_array_literal([]))
            for name in lists_by_name
        }
    )


def build_hybrid_neighbors(
    content_lists: DataFrame, rating_lists: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the positive-score neighbors from both models by their summed score and keep the top `k` per book."""

    def get_score(model_name: str, rec_id: Column) -> Column:
        index = F.array_position(f"{model_name}_ids", rec_id).cast("int") - 1
        return F.coalesce(F.get(f"{model_name}_scores", index), F.lit(0.0))

    def build_entry(rec_id: Column) -> Column:
        content = get_score("content", rec_id)
        rating = get_score("rating", rec_id)
        sort_key = (-round_score(content + rating)).alias("cost")
        return F.struct(
            sort_key,
            rec_id.alias("rec_id"),
            content.alias("content_score"),
            rating.alias("rating_score"),
        )

    ratings = truncate_by_score(rating_lists).selectExpr(
        "id", "rec_ids as rating_ids", "scores as rating_scores"
    )
    joined = packed(truncate_by_score(content_lists)).join(ratings, "id", "full")
    defaults = {
        "packed": F.coalesce("packed", F.lit(b"")),
        "rating_ids": F.coalesce("rating_ids", id_array_literal([])),
    }
    joined = unpack_lists(joined.withColumns(defaults))
    joined = joined.withColumnsRenamed(
        {"rec_ids": "content_ids", "scores": "content_scores"}
    )
    # A content neighbor ranked below k can only reach the top k if it also has a rating score.
    candidates = F.array_union(F.slice("content_ids", 1, k), "rating_ids")
    top_k = F.slice(F.sort_array(F.transform(candidates, build_entry)), 1, k)
    return joined.select("id", F.posexplode(top_k).alias("index", "entry")).select(
        F.col("id").alias("book_id"),
        (F.col("index") + 1).alias("rank"),
        *[f"entry.{name}" for name in ("rec_id", "content_score", "rating_score")],
        (-F.col("entry.cost")).alias("score"),
    )


def build_fallback_neighbors(
    content_lists: DataFrame,
    rating_lists: DataFrame,
    popular_ids: list[int],
    k: int = 9,
) -> DataFrame:
    """Return up to `k` neighbors per book in either model, falling back from ratings to content to `popular_ids`."""
    joined = join_neighbor_lists(
        "full",
        content=truncate_by_score(content_lists),
        rating=truncate_by_score(rating_lists),
    )
    candidates = F.array_distinct(
        F.concat(
            "rating_ids", F.slice("content_ids", 1, k), id_array_literal(popular_ids)
        )
    )
    top_k = F.slice(F.array_remove(candidates, F.col("id")), 1, k)
    source = (
        F.when(F.array_contains("rating_ids", F.col("rec_id")), "ratings")
        .when(F.array_contains("content_ids", F.col("rec_id")), "content")
        .otherwise("popular")
    )
    return joined.select("*", F.posexplode(top_k).alias("index", "rec_id")).select(
        F.col("id").alias("book_id"),
        (F.col("index") + 1).alias("rank"),
        "rec_id",
        source.alias("source"),
    )
