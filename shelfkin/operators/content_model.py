"""Content-based model: cosine similarity between the TF-IDF vectors of book tags."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfkin.operators.catalog import clean_catalog
from shelfkin.operators.tfidf import TermSettings, Vocabulary
from shelfkin.plans.workspace import TableWriter, write_scratch
from shelfkin.similarity import search
from shelfkin.similarity.groups import find_similar_groups
from shelfkin.similarity.vectors import LARGE_TILES, TileConfig, Vectors

N_CONTENT_NEIGHBORS = 98


@dataclass(frozen=True)
class ContentModel:
    """The cleaned `catalog`, its `vocabulary` and the TF-IDF `weights` of every book.

    A saved model also has `bundles`, the same weights grouped into one row per book.
    """

    catalog: DataFrame
    vocabulary: Vocabulary
    weights: DataFrame
    saved_lists: DataFrame | None = None
    bundles: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        settings: TermSettings = TermSettings(),
        write: TableWriter = write_scratch,
    ) -> "ContentModel":
        catalog = write("catalog", clean_catalog(books))
        vocabulary = Vocabulary.fit(catalog, settings, write)
        return cls(catalog, vocabulary, vocabulary.weigh(catalog, fitted=True))

    def shared_vectors(self, sizes: TileConfig = TileConfig()) -> Vectors:
        """Return the vectors without terms that occur in only one book, since those contribute to no score."""
        if self.bundles is not None:
            return Vectors.shared_of(self.bundles, sizes)
        return Vectors.gather(self.vocabulary.weigh_shared(self.catalog), sizes)

    def neighbors(
        self,
        k: int = N_CONTENT_NEIGHBORS,
        pad: bool = True,
        sizes: TileConfig = LARGE_TILES,
        of: DataFrame | None = None,
    ) -> DataFrame:
        """Return each book's `k` nearest neighbors. With `pad`, short lists are padded with zero-score books.

        `of` optionally restricts the query books to a DataFrame of ids. All books remain candidates.
        """
        return search.nearest(
            self.shared_vectors(sizes),
            k,
            self.catalog.select("id") if pad else None,
            of,
        )

    def served_lists(self, of: DataFrame | None = None) -> DataFrame:
        """Return the saved neighbor lists if present, otherwise compute them for the ids in `of` (default: all)."""
        return self.neighbors(of=of) if self.saved_lists is None else self.saved_lists

    def strong_neighbors(
        self,
        k: int = N_CONTENT_NEIGHBORS,
        min_score: float = 0.05,
        sizes: TileConfig = LARGE_TILES,
    ) -> DataFrame:
        """Return approximate neighbor lists containing only entries that score at least `min_score`.

        Most pairs that share only a frequent term score lower, so they are never shuffled and usually not computed.
        """
        return search.nearest(
            search.with_min_score(self.shared_vectors(sizes), min_score), k
        )

    def similar_pairs(
        self, threshold: float, sizes: TileConfig = TileConfig()
    ) -> DataFrame:
        """Return every pair of books `id < rec_id` that scores at least `threshold`."""
        return search.similar_pairs(self.shared_vectors(sizes), threshold)

    def groups(self, threshold: float, sizes: TileConfig = TileConfig()) -> DataFrame:
        """Return each book's `group_id` and `group_size`, where groups are connected components of similar pairs."""
        return find_similar_groups(
            self.catalog.select("id"), self.shared_vectors(sizes), threshold
        )
