WITH terms AS (SELECT id, count(*) OVER (PARTITION BY term) AS holders FROM @tag_terms),
rated AS (SELECT book_id, count(*) OVER (PARTITION BY user_id) AS holders FROM @rating_cells WHERE rating <> 0),
demand AS (SELECT book_id, count(*) AS n_requests FROM @validate_requests GROUP BY book_id)
SELECT k.book_id,
       CASE WHEN k.book_id IN (SELECT id FROM terms WHERE holders > 1) THEN 'ok'
            WHEN k.book_id IN (SELECT id FROM terms) THEN 'isolated'
            WHEN k.book_id IN (SELECT id FROM @clean_catalog) THEN 'no_terms'
            WHEN k.book_id IN (SELECT id FROM books) THEN 'incomplete'
            ELSE 'absent' END AS content_state,
       CASE WHEN k.book_id IN (SELECT book_id FROM rated WHERE holders > 1) THEN 'ok'
            WHEN k.book_id IN (SELECT book_id FROM rated) THEN 'isolated'
            WHEN k.book_id IN (SELECT book_id FROM @rating_cells) THEN 'zero_vector'
            WHEN k.book_id IN (SELECT book_id FROM ratings) THEN 'unrated'
            ELSE 'absent' END AS rating_state,
       coalesce(n_requests, 0) AS n_requests
FROM (SELECT book_id FROM ratings UNION SELECT id FROM books) k LEFT JOIN demand USING (book_id)
WHERE k.book_id IS NOT NULL
