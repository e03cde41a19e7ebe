SELECT queue, count(seq) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM (VALUES ('element'), ('activities')) q(queue) LEFT JOIN @consume_messages USING (queue)
GROUP BY queue
