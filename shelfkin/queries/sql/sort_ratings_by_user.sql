SELECT row_number() OVER (ORDER BY user_id, book_id, rating NULLS LAST) AS position, * FROM @distinct_ratings
