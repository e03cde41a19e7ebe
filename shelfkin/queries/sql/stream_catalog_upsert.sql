SELECT id, title, tags, origin, own_seq AS seq
FROM @catalog_history h
WHERE id IS NOT NULL AND title IS NOT NULL AND tags IS NOT NULL
QUALIFY h.seq = max(h.seq) OVER (PARTITION BY id)
