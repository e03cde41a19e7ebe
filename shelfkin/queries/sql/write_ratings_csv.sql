SELECT book_id, user_id, CASE WHEN isfinite(rating) THEN rating END AS rating,
       CASE WHEN NOT list_contains(markers, status) THEN status END AS status
FROM ratings, @null_markers
