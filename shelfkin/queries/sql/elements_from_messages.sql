SELECT seq, try_cast(regexp_extract(m['element'], '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS id,
       m['name'] AS title, trim(m['tagsString'], '"') AS tags
FROM (SELECT seq, map_from_entries(fields) AS m FROM @decode_messages WHERE outcome = 'ok' AND queue = 'element')
