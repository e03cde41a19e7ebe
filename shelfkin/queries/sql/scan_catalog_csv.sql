SELECT seq, try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT) AS id,
       fields[2] AS title, fields[3] AS tags
FROM @split_lines
WHERE dataset = 'catalog' AND verdict = 'accepted'
