SELECT 'content' AS model, id AS book_id, rank, rec_id, score AS value, score > 0 AS related FROM @content_neighbors
UNION ALL
SELECT 'ratings', book_id, rank, rec_id, distance, distance < 1 FROM @rating_neighbors
