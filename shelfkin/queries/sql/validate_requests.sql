WITH parsed AS (
    SELECT DISTINCT request_id, route,
           try_cast(regexp_extract(book_id, pattern, 1) AS BIGINT) AS book_id,
           try_cast(regexp_extract(num_recs, pattern, 1) AS BIGINT) AS num_recs
    FROM rec_requests, (SELECT '^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]+)[\t-\r\x{85}\p{Z}]*$' AS pattern)
)
SELECT *,
       CASE WHEN route NOT IN ('content_filter', 'knn_recommender') THEN 'bad_route'
            WHEN book_id IS NULL THEN 'bad_book_id'
            WHEN num_recs IS NULL THEN 'bad_num_recs'
            WHEN route = 'content_filter' AND book_id IN (SELECT id FROM @drop_incomplete_items) THEN 'ok'
            WHEN route = 'knn_recommender' AND book_id IN (SELECT book_id FROM @rating_cells) THEN 'ok'
            ELSE 'unknown_book' END AS verdict
FROM parsed
