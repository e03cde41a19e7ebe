SELECT term, count(*) AS doc_freq, ln((1 + (SELECT count(*) FROM @clean_catalog)) / (1 + count(*))) + 1 AS idf
FROM @tag_terms
GROUP BY term
