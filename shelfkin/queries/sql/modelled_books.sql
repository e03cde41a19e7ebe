SELECT 'content' AS model, id AS book_id FROM @clean_catalog
UNION ALL
SELECT 'ratings', book_id FROM @fit_rating_model
