SELECT book_id, user_id, CASE WHEN NOT isnan(rating) THEN rating END AS rating, status,
       count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered
FROM (SELECT *, true AS is_stored FROM ratings UNION ALL SELECT *, false FROM @activities_from_messages)
GROUP BY ALL
