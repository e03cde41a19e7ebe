-- Every line of both deliveries with its verdict, and its unquoted fields with null for the null markers.
WITH all_lines AS (
    SELECT 'catalog' AS dataset, 3 AS width, * FROM book_lines
    UNION ALL
    SELECT 'ratings', 4, * FROM rating_lines
), cut AS (
    SELECT *, regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS pieces FROM all_lines
)
SELECT dataset, width, seq, file_name,
       CASE WHEN line_no = 1 OR regexp_full_match(raw_line, '[ \t]*') THEN 'skipped'
            WHEN array_to_string(pieces, ';') IS DISTINCT FROM raw_line THEN 'bad_quoting'
            WHEN len(pieces) > width THEN 'too_long'
            ELSE 'accepted' END AS verdict,
       list_transform(
           list_transform(pieces, lambda p: CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END),
           lambda f: CASE WHEN NOT list_contains(markers, f) THEN f END) AS fields
FROM cut, @null_markers
