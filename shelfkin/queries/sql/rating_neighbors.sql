WITH known AS @fit_rating_model
SELECT a.book_id,
       row_number() OVER (PARTITION BY a.book_id ORDER BY coalesce(d.distance, 1), b.book_id)::INT AS rank,
       b.book_id AS rec_id, coalesce(d.distance, 1) AS distance
FROM known a JOIN known b ON a.book_id <> b.book_id
LEFT JOIN @co_rated_distances d ON d.book_id = a.book_id AND d.rec_id = b.book_id
QUALIFY rank <= 9
