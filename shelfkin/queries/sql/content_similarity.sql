SELECT * FROM @content_scores WHERE id < rec_id AND score >= 0.2
