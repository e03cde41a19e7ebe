WITH marked AS (
    SELECT *, [title, tags] IS DISTINCT FROM lag([title, tags]) OVER (PARTITION BY id ORDER BY seq) AS starts
    FROM @catalog_history WHERE id IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY seq)::INT AS version FROM marked
)
SELECT id, version, title, tags, arg_min(origin, seq) AS origin, arg_min(own_seq, seq) AS first_seq,
       count(*) AS n_rows, version = max(version) OVER (PARTITION BY id) AS is_current
FROM numbered
GROUP BY id, version, title, tags
