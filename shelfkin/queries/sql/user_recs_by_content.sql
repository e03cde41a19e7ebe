WITH seeds AS (
    SELECT DISTINCT user_id, book_id FROM ratings WHERE user_id IS NOT NULL
), votes AS (
    SELECT user_id, rec_id, round(sum(score), 6) AS score, arg_min(id, (-score, id)) AS because_id
    FROM seeds JOIN @content_neighbors ON id = book_id
    WHERE score > 0
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, rec_id)::INT AS rank,
       rec_id, score, because_id
FROM votes v ANTI JOIN seeds s ON s.user_id = v.user_id AND s.book_id = v.rec_id
QUALIFY rank <= 10
