SELECT r.seq, r.book_id, r.user_id, c.title
FROM ratings r LEFT JOIN @clean_catalog c ON c.id = r.book_id
