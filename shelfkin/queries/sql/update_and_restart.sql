WITH updated_books AS MATERIALIZED @catalog_history, updated_ratings AS MATERIALIZED @rating_history
SELECT * FROM (
    WITH books AS (SELECT * FROM updated_books), ratings AS (SELECT * FROM updated_ratings)
    SELECT coalesce(id, book_id) AS book_id, title, tags, n_raters, norm
    FROM @clean_catalog FULL JOIN @fit_rating_model ON id = book_id
)
