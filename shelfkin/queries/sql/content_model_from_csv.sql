WITH books AS @scan_catalog_csv
SELECT n.id, rank, rec_id, title, score FROM @content_neighbors n JOIN @clean_catalog c ON c.id = n.rec_id
