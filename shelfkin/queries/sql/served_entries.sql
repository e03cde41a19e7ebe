SELECT request_id, rank, rec_id, title, score, distance, error
FROM (
    SELECT * FROM @serve_content_requests
    UNION ALL BY NAME
    SELECT * FROM @serve_rating_requests
    UNION ALL BY NAME
    SELECT request_id, 0 AS rank, 'could not process request' AS error
    FROM @validate_requests WHERE verdict = 'bad_route'
)
