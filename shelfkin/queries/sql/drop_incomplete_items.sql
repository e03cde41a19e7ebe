SELECT seq, id, title, tags FROM books WHERE id IS NOT NULL AND title IS NOT NULL AND tags IS NOT NULL
