-- Stored rows and then messages, renumbered in `seq`; `own_seq` is the row's number in its source.
SELECT row_number() OVER (ORDER BY origin DESC, seq) AS seq, id, title, tags, origin, h.seq AS own_seq
FROM (SELECT *, 'stored' AS origin FROM books UNION ALL SELECT *, 'message' FROM @elements_from_messages) h
