WITH updated_books AS MATERIALIZED @catalog_history
SELECT term, coalesce(o.doc_freq, 0) AS old_freq, coalesce(n.doc_freq, 0) AS new_freq,
       o.idf AS old_idf, n.idf AS new_idf
FROM @term_idf o
FULL JOIN (WITH books AS (SELECT * FROM updated_books) SELECT * FROM @term_idf) n USING (term)
WHERE old_freq <> new_freq
