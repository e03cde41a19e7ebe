WITH typed AS (
    SELECT seq,
           try_cast(regexp_extract(m['element'], '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS book_id,
           try_cast(regexp_extract(m['userId'], '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS user_id,
           try_cast(regexp_extract(m['weight'], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS rating,
           NULL::VARCHAR AS status
    FROM (SELECT seq, map_from_entries(fields) AS m FROM @decode_messages WHERE outcome = 'ok' AND queue = 'activities')
)
SELECT * REPLACE (CASE WHEN isfinite(rating) THEN rating END AS rating) FROM typed
