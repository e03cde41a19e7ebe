WITH arrivals AS (
    SELECT seq, queue,
           1 + (received_at >= TIMESTAMPTZ '2024-03-11 00:00:00+00')::INTEGER
             + (received_at >= TIMESTAMPTZ '2024-03-18 00:00:00+00')::INTEGER
             + (received_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00')::INTEGER AS portion
    FROM @receive_messages WHERE queue IN ('element', 'activities')
), distinct_rows AS (
    SELECT 'element' AS queue, min(coalesce(portion, 0)) AS portion
    FROM @catalog_history h LEFT JOIN arrivals a ON origin = 'message' AND a.seq = own_seq
    GROUP BY id, title, tags
    UNION ALL
    SELECT 'activities', min(coalesce(portion, 0))
    FROM @rating_history h LEFT JOIN arrivals a ON origin = 'message' AND a.seq = own_seq
    GROUP BY book_id, user_id, CASE WHEN NOT isnan(rating) THEN rating END, status
), datasets AS (
    SELECT 'catalog' AS dataset, 'element' AS queue, count(*) AS n_original FROM books
    UNION ALL
    SELECT 'ratings', 'activities', count(*) FROM ratings
)
SELECT run_no::INTEGER AS run_no, dataset,
       (SELECT count(*) FROM arrivals a WHERE a.queue = d.queue AND portion = run_no) AS n_waiting,
       CASE WHEN run_no >= (SELECT min(portion) FROM arrivals)
            THEN (SELECT count(*) FROM distinct_rows r WHERE r.queue = d.queue AND portion <= run_no)
            ELSE n_original END AS n_rows,
       1 AS n_versions
FROM range(6) runs(run_no), datasets d
