SELECT id, arg_min(title, seq) AS title, arg_max(tags, seq) AS tags
FROM @normalize_tags
WHERE id IS NOT NULL AND title IS NOT NULL AND tags IS NOT NULL
GROUP BY id
