WITH typed AS (
    SELECT seq,
           try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT) AS book_id,
           try_cast(regexp_extract(fields[2], '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT) AS user_id,
           try_cast(regexp_extract(fields[3], '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS rating,
           fields[4] AS status
    FROM @split_lines
    WHERE dataset = 'ratings' AND verdict = 'accepted'
)
SELECT * REPLACE (CASE WHEN isfinite(rating) THEN rating END AS rating) FROM typed
