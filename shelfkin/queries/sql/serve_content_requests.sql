WITH lists AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_entries FROM @content_neighbors)
SELECT request_id, coalesce(rank, 0) AS rank, rec_id, title, score,
       CASE WHEN verdict <> 'ok' THEN 'could not process request' END AS error
FROM @validate_requests r
LEFT JOIN lists l ON l.id = r.book_id AND rank <= CASE WHEN num_recs < 0 THEN n_entries + num_recs ELSE num_recs END
LEFT JOIN @clean_catalog c ON c.id = l.rec_id
WHERE route = 'content_filter'
