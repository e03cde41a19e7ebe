SELECT call_id, q.queue, count(seq) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq, clears AS cleared
FROM @ordered_calls c
JOIN (VALUES ('element'), ('activities')) q(queue) ON c.route = 'message_checker'
LEFT JOIN @receive_messages m
    ON m.queue = q.queue AND received_at <= called_at AND received_at > coalesce(cleared_until, '-infinity')
GROUP BY ALL
