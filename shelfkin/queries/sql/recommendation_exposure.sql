WITH served AS (
    SELECT CASE WHEN score IS NULL THEN 'ratings' ELSE 'content' END AS model, rec_id AS book_id, count(*) AS n_served
    FROM @served_entries WHERE rank > 0 GROUP BY ALL
)
SELECT b.model, b.book_id, count(*) FILTER (related) AS n_related, count(*) FILTER (NOT related) AS n_filler,
       count(*) FILTER (rank = 1) AS n_first, coalesce(any_value(n_served), 0) AS n_served
FROM @modelled_books b
LEFT JOIN served USING (model, book_id)
LEFT JOIN @listed_entries e ON e.model = b.model AND e.rec_id = b.book_id
GROUP BY ALL
