SELECT seq, book_id, user_id, rating, status FROM ratings WHERE rating IS DISTINCT FROM 0
