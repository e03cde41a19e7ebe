"""Brute-force reference implementations of the models, using dense NumPy all-pairs comparison."""

import re
from collections import Counter

import numpy as np

Vectors = dict[int, dict[object, float]]
Lists = dict[int, list[tuple[int, float]]]


def term_counts(tags: str) -> Counter:
    text = "".join(character for character in tags.lower() if not character.isdigit())
    tokens = [token for token in re.findall(r"\w\w+", text) if token != "или"]
    return Counter(
        " ".join(tokens[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(tokens) - n + 1)
    )


def tfidf(texts: dict[int, str], corpus: dict[int, str]) -> Vectors:
    doc_freq = Counter(term for tags in corpus.values() for term in term_counts(tags))
    idf = {
        term: np.log((1 + len(corpus)) / (1 + n)) + 1 for term, n in doc_freq.items()
    }
    return {
        key: {
            term: n * idf[term] for term, n in term_counts(tags).items() if term in idf
        }
        for key, tags in texts.items()
    }


def cosine_similarities(queries: Vectors, candidates: Vectors) -> np.ndarray:
    features = list(
        {
            feature
            for vectors in (queries, candidates)
            for vector in vectors.values()
            for feature in vector
        }
    )

    def to_normalized_matrix(vectors: Vectors) -> np.ndarray:
        matrix = np.array(
            [
                [vector.get(feature, 0.0) for feature in features]
                for vector in vectors.values()
            ]
        )
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    return to_normalized_matrix(queries) @ to_normalized_matrix(candidates).T


def nearest(
    queries: Vectors, k: int, candidates: Vectors | None = None, half_up: bool = True
) -> Lists:
    """Return the top `k` candidates per query by cosine similarity. Candidates default to the other queries."""
    pool = queries if candidates is None else candidates
    scores = np.round(
        cosine_similarities(queries, pool) + (1e-14 if half_up else -1e-14), 6
    )
    neighbor_lists = {}
    for query_id, row in zip(queries, scores):
        neighbors = [
            (rec_id, float(score))
            for rec_id, score in zip(pool, row)
            if candidates is not None or rec_id != query_id
        ]
        neighbor_lists[query_id] = sorted(
            neighbors, key=lambda entry: (-entry[1], entry[0])
        )[:k]
    return neighbor_lists


def filter_related(neighbor_lists: Lists, min_score: float = 1e-6) -> Lists:
    filtered = {
        key: [entry for entry in neighbors if entry[1] >= min_score]
        for key, neighbors in neighbor_lists.items()
    }
    return {key: neighbors for key, neighbors in filtered.items() if neighbors}
