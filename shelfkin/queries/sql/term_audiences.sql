-- The exact audiences, which the query estimates.
SELECT term, count(DISTINCT id) AS n_books, count(DISTINCT user_id) AS n_users
FROM @tag_terms LEFT JOIN ratings ON book_id = id
WHERE n_words = 1
GROUP BY term
