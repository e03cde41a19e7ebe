SELECT book_id, user_id, CASE WHEN isfinite(rating) THEN rating ELSE 0 END AS rating, origin, own_seq AS seq
FROM @rating_history h
WHERE book_id IS NOT NULL AND user_id IS NOT NULL AND h.rating IS DISTINCT FROM 0
QUALIFY h.seq = max(h.seq) OVER (PARTITION BY book_id, user_id)
