SELECT model, book_id, coalesce(list(rec_id ORDER BY rank) FILTER (rank > 0), []) AS ids,
       coalesce(list(rec_id) FILTER (related AND rank <= 9), []) AS top_related
FROM @modelled_books LEFT JOIN @listed_entries USING (model, book_id)
GROUP BY ALL
