WITH calls AS @ordered_calls, seen AS (
    SELECT seq, queue, min(turn) FILTER (route = 'csv_updater') AS applied_turn,
           min(called_at) FILTER (route = 'csv_updater') AS applied_at, bool_or(clears) AS was_cleared
    FROM @receive_messages
    LEFT JOIN calls ON received_at <= called_at AND received_at > coalesce(cleared_until, '-infinity')
    WHERE queue IN ('element', 'activities')
    GROUP BY ALL
), traced AS (
    SELECT *, (SELECT min(called_at) FROM calls WHERE route = 'model_updater' AND turn > applied_turn) AS live_at
    FROM seen
)
SELECT seq, queue,
       CASE WHEN live_at IS NOT NULL THEN 'live' WHEN applied_at IS NOT NULL THEN 'applied'
            WHEN was_cleared THEN 'discarded' ELSE 'pending' END AS fate,
       applied_at, live_at
FROM traced
