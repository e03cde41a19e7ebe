WITH answers AS (SELECT request_id, count(rec_id) AS n_recs FROM @served_entries GROUP BY request_id)
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, route, count(*) AS n_requests,
       count(*) FILTER (verdict = 'ok') AS n_ok,
       count(*) FILTER (verdict = 'unknown_book') AS n_unknown,
       count(*) FILTER (verdict NOT IN ('ok', 'unknown_book')) AS n_invalid,
       count(DISTINCT book_id) FILTER (verdict = 'ok') AS n_books,
       sum(n_recs)::BIGINT AS n_recs,
       count(*) FILTER (verdict = 'ok' AND n_recs < num_recs) AS n_capped
FROM @validate_requests
JOIN (SELECT DISTINCT request_id, requested_at FROM rec_requests) USING (request_id)
JOIN answers USING (request_id)
GROUP BY ALL
