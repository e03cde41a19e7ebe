WITH introductions AS (
    SELECT 'content_filter' AS route, id AS book_id, seq
    FROM @elements_from_messages WHERE title IS NOT NULL AND tags IS NOT NULL
    UNION ALL
    SELECT 'knn_recommender', book_id, seq
    FROM @activities_from_messages WHERE user_id IS NOT NULL AND rating IS DISTINCT FROM 0
)
SELECT request_id, route, book_id, requested_at, min(received_at) AS known_at, min(f.live_at) AS live_at
FROM @validate_requests
JOIN (SELECT DISTINCT request_id, requested_at FROM rec_requests) USING (request_id)
JOIN introductions USING (route, book_id)
JOIN broker_frames USING (seq)
JOIN @message_fate f USING (seq)
WHERE verdict = 'unknown_book'
GROUP BY request_id, route, book_id, requested_at
HAVING known_at <= requested_at AND count(*) FILTER (f.live_at <= requested_at) = 0
