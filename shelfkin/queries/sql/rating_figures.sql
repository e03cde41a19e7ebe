SELECT count(*) AS n_books, coalesce(sum(n_raters), 0)::BIGINT AS n_cells, coalesce(sum(norm), 0) AS norm_sum
FROM @fit_rating_model
