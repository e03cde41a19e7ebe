WITH delivered AS @scan_catalog_csv
SELECT * FROM (VALUES (1, 'built'), (2, 'reused')) starts(start_no, action), @content_figures
UNION ALL
SELECT 3,
       CASE WHEN EXISTS ((FROM books EXCEPT FROM delivered) UNION (FROM delivered EXCEPT FROM books))
            THEN 'built' ELSE 'reused' END, *
FROM (WITH books AS (SELECT * FROM delivered) SELECT * FROM @content_figures)
