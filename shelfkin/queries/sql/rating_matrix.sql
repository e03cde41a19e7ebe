SELECT book_id, user_id - (user_id & 65535) AS first_user_id,
       list(user_id ORDER BY user_id) AS user_ids, list(rating ORDER BY user_id) AS ratings
FROM @rating_cells
GROUP BY ALL
