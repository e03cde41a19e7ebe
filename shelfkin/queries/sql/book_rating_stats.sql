SELECT book_id, title, n_rows, n_users, coalesce(n_raters, 0) AS n_raters, mean_rating, median_rating
FROM (
    SELECT book_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM ratings WHERE book_id IS NOT NULL AND user_id IS NOT NULL GROUP BY book_id
)
LEFT JOIN (
    SELECT book_id, count(*) AS n_raters, avg(rating) AS mean_rating, median(rating) AS median_rating
    FROM @rating_cells WHERE rating <> 0 GROUP BY book_id
) USING (book_id)
LEFT JOIN @clean_catalog ON id = book_id
