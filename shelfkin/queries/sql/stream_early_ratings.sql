WITH announced AS (
    SELECT id AS book_id, min(received_at) AS announced_at
    FROM @elements_from_messages m JOIN broker_frames USING (seq) ANTI JOIN books b ON b.id = m.id
    WHERE id IS NOT NULL
    GROUP BY id
), rated AS (
    SELECT book_id, user_id, received_at
    FROM @activities_from_messages JOIN broker_frames USING (seq)
    WHERE user_id IS NOT NULL AND rating <> 0
)
SELECT book_id, announced_at, min(received_at) AS first_rated_at,
       count(DISTINCT user_id) FILTER (received_at < announced_at) AS n_before,
       count(DISTINCT user_id)
           FILTER (received_at >= announced_at AND received_at < announced_at + INTERVAL 24 HOUR) AS n_first_day
FROM announced LEFT JOIN rated USING (book_id)
GROUP BY ALL
