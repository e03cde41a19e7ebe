WITH RECURSIVE links AS MATERIALIZED (SELECT id, rec_id FROM @content_scores WHERE score >= 0.5),
reached(id, other) AS (
    SELECT id, id FROM @clean_catalog
    UNION
    SELECT r.id, l.rec_id FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
