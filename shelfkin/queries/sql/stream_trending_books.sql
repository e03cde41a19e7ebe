WITH audiences AS (
    SELECT to_timestamp((floor(epoch(coalesce(sent_at, received_at)) / 21600) - back) * 21600) AS window_start,
           book_id, count(DISTINCT user_id) AS n_users
    FROM @activities_from_messages JOIN broker_frames USING (seq), range(4) slides(back)
    WHERE book_id IS NOT NULL AND user_id IS NOT NULL AND rating > 0
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, book_id)::INT AS rank,
       book_id, n_users
FROM audiences
QUALIFY rank <= 10
