WITH announced AS MATERIALIZED (
    SELECT * FROM @elements_from_messages WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM @clean_catalog)
), new_vectors AS (
    SELECT id AS seq, term, occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM (WITH books AS (SELECT seq, seq AS id, title, tags FROM announced) SELECT * FROM @tag_terms)
    JOIN @term_idf USING (term)
), scores AS (
    SELECT seq, v.id AS rec_id, round(sum(n.weight * v.weight) + 1e-14, 6) AS score
    FROM new_vectors n JOIN @tfidf_vectors v USING (term)
    GROUP BY ALL
)
SELECT seq, id, row_number() OVER (PARTITION BY seq ORDER BY score DESC, rec_id)::INT AS rank, rec_id, score
FROM scores JOIN announced USING (seq)
WHERE score > 0
QUALIFY rank <= 98
