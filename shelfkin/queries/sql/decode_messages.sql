WITH cut AS (
    SELECT *, string_split(body[instr(body, '{') + 1:instr(body, '}') - 1], ', ') AS pieces FROM broker_frames
), classified AS (
    SELECT *,
           CASE WHEN kind <> 'message' THEN 'broker_error'
                WHEN body IS NULL OR instr(body, '{') = 0 OR instr(body, '}') < instr(body, '{') THEN 'bad_braces'
                WHEN len(list_filter(pieces, lambda p: len(string_split(p, '=')) <> 2)) > 0 THEN 'bad_field'
                ELSE 'ok' END AS outcome
    FROM cut
), sides AS (
    SELECT seq, generate_subscripts(pieces, 1) AS place,
           list_transform(string_split(unnest(pieces), '='),
                          lambda s: regexp_replace(s, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS side
    FROM classified WHERE outcome = 'ok'
), latest AS (
    SELECT seq, side[1] AS name, arg_max(side[2], place) AS value FROM sides GROUP BY ALL
)
SELECT seq, queue, outcome, CASE WHEN outcome = 'ok' THEN split_part(body, '{', 1) END AS title, fields
FROM classified
LEFT JOIN (
    SELECT seq, list({'name': name, 'value': value} ORDER BY name) AS fields FROM latest GROUP BY seq
) USING (seq)
