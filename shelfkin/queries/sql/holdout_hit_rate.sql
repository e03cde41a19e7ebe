WITH cells AS MATERIALIZED @rating_cells, trials AS (
    SELECT user_id, seq, book_id AS target, lag(book_id) OVER (PARTITION BY user_id ORDER BY seq) AS seed
    FROM cells WHERE rating > 0
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id) AND seed IS NOT NULL
), training AS MATERIALIZED (
    SELECT seq, book_id, user_id, nullif(rating, 0) AS rating, NULL AS status FROM cells ANTI JOIN trials USING (seq)
), offers AS (
    SELECT 'content' AS model, id AS seed, rank, rec_id AS target FROM @content_neighbors
    UNION ALL
    SELECT 'ratings', book_id, rank, rec_id
    FROM (WITH ratings AS (SELECT * FROM training) SELECT * FROM @rating_neighbors)
    UNION ALL
    SELECT 'popular', seed, row_number() OVER (PARTITION BY seed ORDER BY n DESC, book_id), book_id
    FROM (SELECT DISTINCT seed FROM trials)
    JOIN (SELECT book_id, count(*) AS n FROM training WHERE rating > 0 GROUP BY book_id) ON book_id <> seed
), outcomes AS (
    SELECT m.model, t.user_id, o.rank
    FROM (VALUES ('content'), ('ratings'), ('popular')) m(model)
    LEFT JOIN trials t ON true
    LEFT JOIN offers o ON o.model = m.model AND o.seed = t.seed AND o.target = t.target AND o.rank <= 9
)
SELECT model, count(user_id) AS n_users, count(rank) AS n_hits, n_hits / nullif(n_users, 0) AS hit_rate,
       coalesce(sum(1 / rank), 0) / nullif(n_users, 0) AS mrr
FROM outcomes
GROUP BY model
