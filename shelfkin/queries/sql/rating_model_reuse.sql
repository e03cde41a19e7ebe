WITH delivered AS @scan_ratings_csv
SELECT * FROM (VALUES (1, 'built'), (2, 'reused')) starts(start_no, action), @rating_figures
UNION ALL
SELECT 3,
       CASE WHEN EXISTS ((FROM ratings EXCEPT FROM delivered) UNION (FROM delivered EXCEPT FROM ratings))
            THEN 'built' ELSE 'reused' END, *
FROM (WITH ratings AS (SELECT * FROM delivered) SELECT * FROM @rating_figures)
