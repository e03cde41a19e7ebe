SELECT * FROM @receive_messages
WHERE queue IN ('element', 'activities')
  AND received_at > (SELECT coalesce(max(called_at), '-infinity') FROM @ordered_calls WHERE clears)
