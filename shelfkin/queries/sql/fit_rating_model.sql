SELECT book_id, count(*) FILTER (rating <> 0) AS n_raters, sqrt(sum(rating * rating)) AS norm
FROM @rating_cells
GROUP BY book_id
