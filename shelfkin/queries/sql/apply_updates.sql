SELECT 'catalog' AS dataset, id AS book_id, title, tags FROM @merge_catalog
UNION ALL BY NAME
SELECT 'ratings' AS dataset, book_id, user_id, rating, status FROM @merge_ratings
