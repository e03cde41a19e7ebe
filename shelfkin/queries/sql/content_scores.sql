WITH vectors AS @tfidf_vectors
SELECT a.id, b.id AS rec_id, round(sum(a.weight * b.weight) + 1e-14, 6) AS score
FROM vectors a JOIN vectors b ON a.term = b.term AND a.id <> b.id
GROUP BY ALL
