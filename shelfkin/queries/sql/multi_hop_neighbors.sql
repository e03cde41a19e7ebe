WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM @rating_neighbors WHERE distance < 1),
paths(book_id, rec_id, cost, hops) AS (
    SELECT book_id, rec_id, distance, 1 FROM links
    UNION ALL
    SELECT p.book_id, l.rec_id, round(p.cost + l.distance, 6), p.hops + 1
    FROM paths p JOIN links l ON l.book_id = p.rec_id WHERE p.hops < 3
), best AS (
    SELECT * FROM paths WHERE book_id <> rec_id
    QUALIFY row_number() OVER (PARTITION BY book_id, rec_id ORDER BY cost, hops) = 1
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY cost, hops, rec_id)::INT AS rank, rec_id, cost, hops
FROM best
QUALIFY rank <= 20
