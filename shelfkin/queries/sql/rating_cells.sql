SELECT book_id, user_id, arg_max(CASE WHEN isfinite(rating) THEN rating ELSE 0 END, seq) AS rating, max(seq) AS seq
FROM @drop_zero_ratings
WHERE book_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
