SELECT id, CASE WHEN NOT list_contains(markers, title) THEN title END AS title,
       CASE WHEN NOT list_contains(markers, tags) THEN tags END AS tags
FROM books, @null_markers
