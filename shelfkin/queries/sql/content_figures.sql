SELECT (SELECT count(*) FROM @clean_catalog) AS n_books, count(*) AS n_rows, coalesce(sum(score), 0) AS score_sum
FROM @content_neighbors
