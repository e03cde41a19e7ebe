WITH votes AS (
    SELECT user_id, rec_id, round(sum(rating * (1 - distance)), 8) AS score, count(*) AS n_seeds
    FROM @rating_cells JOIN @rating_neighbors USING (book_id)
    WHERE rating > 0 AND distance < 1
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, rec_id)::INT AS rank,
       rec_id, score, n_seeds
FROM votes v ANTI JOIN ratings r ON r.user_id = v.user_id AND r.book_id = v.rec_id
QUALIFY rank <= 10
