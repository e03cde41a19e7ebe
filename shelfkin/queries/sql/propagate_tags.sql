WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM @rating_neighbors WHERE distance < 1),
tagged(book_id, donor_id, round_no) USING KEY (book_id) AS (
    SELECT DISTINCT id, id, 0 FROM @tag_terms
    UNION ALL
    SELECT l.book_id, arg_min(t.donor_id, l.rank), max(t.round_no) + 1
    FROM links l JOIN tagged t ON t.book_id = l.rec_id
    WHERE l.book_id NOT IN (SELECT book_id FROM recurring.tagged)
    GROUP BY l.book_id
)
SELECT book_id, donor_id, c.tags, round_no
FROM @fit_rating_model LEFT JOIN tagged USING (book_id) LEFT JOIN @clean_catalog c ON c.id = donor_id
WHERE round_no IS DISTINCT FROM 0
