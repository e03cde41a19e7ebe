WITH vectors AS @tfidf_vectors, parts AS (
    SELECT n.id, n.rec_id, n.score, a.term, round(a.weight * b.weight, 9) AS part
    FROM @content_neighbors n
    JOIN vectors a ON a.id = n.id
    JOIN vectors b ON b.id = n.rec_id AND b.term = a.term
    WHERE n.score > 0
)
SELECT id, rec_id, score, count(*) AS n_shared,
       first(term ORDER BY part DESC, len(string_split(term, ' ')) DESC, term) AS top_term, max(part) AS top_part
FROM parts
GROUP BY ALL
