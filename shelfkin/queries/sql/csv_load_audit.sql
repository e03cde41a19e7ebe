WITH unusable AS (
    SELECT 'catalog' AS dataset, seq FROM @scan_catalog_csv WHERE id IS NULL OR title IS NULL OR tags IS NULL
    UNION ALL
    SELECT 'ratings', seq FROM @scan_ratings_csv WHERE book_id IS NULL OR user_id IS NULL
)
SELECT l.dataset, file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'bad_quoting') AS n_bad_quoting,
       count(*) FILTER (verdict = 'too_long') AS n_too_long,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict = 'accepted' AND len(fields) < width) AS n_short,
       count(u.seq) AS n_unusable
FROM @split_lines l LEFT JOIN unusable u ON u.dataset = l.dataset AND u.seq = l.seq
GROUP BY ALL
