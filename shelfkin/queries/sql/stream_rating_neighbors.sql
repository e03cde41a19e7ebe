WITH updated_ratings AS MATERIALIZED @rating_history
SELECT * FROM (WITH ratings AS (SELECT * FROM updated_ratings) SELECT * FROM @rating_neighbors)
