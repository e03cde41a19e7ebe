WITH known AS @clean_catalog
SELECT a.id,
       row_number() OVER (PARTITION BY a.id ORDER BY coalesce(s.score, 0) DESC, b.id)::INT AS rank,
       b.id AS rec_id, coalesce(s.score, 0) AS score
FROM known a JOIN known b ON a.id <> b.id
LEFT JOIN @content_scores s ON s.id = a.id AND s.rec_id = b.id
QUALIFY rank <= 98
