-- Wrapping a value in a list makes null count as one more distinct value.
SELECT book_id, user_id, count(DISTINCT [value]) AS n_values, min(value) AS lowest, max(value) AS highest,
       arg_max_null(value, seq) AS latest, count(DISTINCT [value]) FILTER (origin = 'stored') < 2 AS from_messages
FROM (SELECT *, CASE WHEN isfinite(rating) THEN rating END AS value FROM @rating_history)
WHERE book_id IS NOT NULL AND user_id IS NOT NULL AND rating IS DISTINCT FROM 0
GROUP BY book_id, user_id
HAVING n_values > 1
