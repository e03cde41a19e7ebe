SELECT request_id, coalesce(rank, 0) AS rank, rec_id, distance,
       CASE WHEN verdict <> 'ok' THEN 'could not process request' END AS error
FROM @validate_requests r LEFT JOIN @rating_neighbors l ON l.book_id = r.book_id AND rank <= num_recs
WHERE route = 'knn_recommender'
