WITH popular AS (
    SELECT book_id AS rec_id, row_number() OVER (ORDER BY count(*) DESC, book_id) AS place
    FROM @rating_cells WHERE rating > 0 GROUP BY book_id
), offers AS (
    SELECT book_id, rec_id, 'ratings' AS source, 1 AS turn, rank AS place FROM @rating_neighbors WHERE distance < 1
    UNION ALL
    SELECT id, rec_id, 'content', 2, rank FROM @content_neighbors WHERE score > 0
    UNION ALL
    SELECT id, rec_id, 'popular', 3, place
    FROM (SELECT id FROM @clean_catalog UNION SELECT book_id FROM @rating_cells) JOIN popular ON id <> rec_id
), first_offers AS (
    SELECT * FROM offers QUALIFY turn = min(turn) OVER (PARTITION BY book_id, rec_id)
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY turn, place)::INT AS rank, rec_id, source
FROM first_offers
QUALIFY rank <= 9
