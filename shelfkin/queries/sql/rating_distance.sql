SELECT * FROM @co_rated_distances
WHERE book_id IN (SELECT book_id FROM @validate_requests WHERE route = 'knn_recommender' AND verdict = 'ok')
