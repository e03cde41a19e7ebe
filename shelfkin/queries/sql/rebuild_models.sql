SELECT 'base_dataset' AS stage, 'ok' AS status, (SELECT count(*) FROM @clean_catalog) AS n_books,
       count(*) AS n_rows, coalesce(sum(rating), 0) AS total
FROM @rating_cells
UNION ALL
SELECT 'filtering_system', 'ok', count(DISTINCT id), count(*), coalesce(sum(score), 0) FROM @content_neighbors
UNION ALL
SELECT 'knn_model', 'ok', * FROM @rating_figures
