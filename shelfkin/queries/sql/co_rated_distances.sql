WITH cells AS (SELECT * FROM @rating_cells JOIN @fit_rating_model USING (book_id) WHERE rating <> 0)
SELECT a.book_id, b.book_id AS rec_id, count(*) AS common_raters,
       round(least(greatest(1 - sum(a.rating * b.rating) / (a.norm * b.norm), 0), 2) + 1e-14, 6) AS distance
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.book_id <> b.book_id
GROUP BY a.book_id, b.book_id, a.norm, b.norm
