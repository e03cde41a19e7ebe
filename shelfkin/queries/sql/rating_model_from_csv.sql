WITH ratings AS @scan_ratings_csv
SELECT * FROM @rating_neighbors
