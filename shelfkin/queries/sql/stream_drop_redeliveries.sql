SELECT seq, queue, message_id, received_at, body
FROM broker_frames
WHERE kind = 'message'
QUALIFY message_id IS NULL OR seq = min(seq) OVER (PARTITION BY queue, message_id)
