WITH candidates AS (
    SELECT book_id, rec_id, coalesce(score, 0) AS content_score, round(1 - coalesce(distance, 1), 6) AS rating_score
    FROM (SELECT id AS book_id, rec_id, score FROM @content_neighbors WHERE score > 0)
    FULL JOIN (SELECT * FROM @rating_neighbors WHERE distance < 1) USING (book_id, rec_id)
), scored AS (
    SELECT *, round(content_score + rating_score, 6) AS score FROM candidates
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, rec_id)::INT AS rank,
       rec_id, content_score, rating_score, score
FROM scored
QUALIFY rank <= 10
