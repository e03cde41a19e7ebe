SELECT id, term, occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
FROM @tag_terms JOIN @term_idf USING (term)
