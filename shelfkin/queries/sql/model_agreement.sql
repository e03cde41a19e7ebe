WITH lists AS @neighbor_lists
SELECT book_id, len(c.top_related)::INT AS n_content, len(r.top_related)::INT AS n_rating,
       len(list_intersect(c.top_related, r.top_related))::INT AS n_shared,
       n_shared / nullif(n_content + n_rating - n_shared, 0) AS jaccard
FROM lists c JOIN lists r USING (book_id)
WHERE c.model = 'content' AND r.model = 'ratings'
