SELECT * FROM @normalize_tags
WHERE id IS NOT NULL AND title IS NOT NULL AND tags IS NOT NULL
ORDER BY seq LIMIT 100
