SELECT request_id, route,
       CASE WHEN error IS NULL THEN coalesce(list(rec_id ORDER BY rank) FILTER (rank > 0), []) END AS rec_ids, error
FROM @served_entries JOIN (SELECT DISTINCT request_id, route FROM rec_requests) USING (request_id)
GROUP BY request_id, route, error
