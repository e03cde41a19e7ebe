SELECT id, title, tags, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered
FROM (SELECT *, true AS is_stored FROM books UNION ALL SELECT *, false FROM @elements_from_messages)
GROUP BY ALL
