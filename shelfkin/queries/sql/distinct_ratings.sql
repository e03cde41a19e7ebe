SELECT DISTINCT user_id, book_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating
FROM @drop_zero_ratings
WHERE book_id IS NOT NULL AND user_id IS NOT NULL
