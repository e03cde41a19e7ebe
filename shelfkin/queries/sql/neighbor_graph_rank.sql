WITH RECURSIVE nodes AS MATERIALIZED (SELECT book_id, count(*) OVER () AS m FROM @fit_rating_model),
links AS MATERIALIZED (
    SELECT book_id, rec_id, (1 - distance) / sum(1 - distance) OVER (PARTITION BY book_id) AS share
    FROM @rating_neighbors WHERE distance < 1
), walk(step, book_id, mass) AS (
    SELECT 0, book_id, 1 / m FROM nodes
    UNION ALL
    SELECT s.step + 1, n.book_id, 0.15 / n.m + 0.85 * (s.stranded / n.m + coalesce(r.received, 0))
    FROM nodes n
    JOIN (
        SELECT step, coalesce(sum(mass) FILTER (book_id NOT IN (SELECT book_id FROM links)), 0) AS stranded
        FROM walk GROUP BY step
    ) s ON s.step < 20
    LEFT JOIN (
        SELECT rec_id, sum(mass * share) AS received FROM walk JOIN links USING (book_id) GROUP BY rec_id
    ) r ON r.rec_id = n.book_id
)
SELECT book_id, mass, (SELECT count(*) FROM links WHERE rec_id = walk.book_id) AS in_links FROM walk WHERE step = 20
