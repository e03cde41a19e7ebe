WITH centered AS (
    SELECT book_id, user_id, rating - avg(rating) OVER (PARTITION BY user_id) AS value
    FROM @rating_cells WHERE rating <> 0
), vectors AS (
    SELECT *, sqrt(sum(value * value) OVER (PARTITION BY book_id)) AS norm FROM centered QUALIFY norm >= 1e-9
), pairs AS (
    SELECT a.book_id, b.book_id AS rec_id,
           round(sum(a.value * b.value) / (a.norm * b.norm) + 1e-14, 6) AS similarity, count(*) AS common_raters
    FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id, a.norm, b.norm
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, rec_id)::INT AS rank,
       rec_id, similarity, common_raters
FROM pairs
WHERE common_raters >= 3 AND similarity > 0
QUALIFY rank <= 9
