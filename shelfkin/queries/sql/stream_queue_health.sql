SELECT f.queue, date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_frames,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'broker_error') AS n_errors,
       count(*) FILTER (outcome NOT IN ('ok', 'broker_error')) AS n_rejected,
       count(*) FILTER (list_contains(headers, {'name': 'redelivered', 'value': 'true'})) AS n_redelivered,
       count(*) FILTER (received_at - sent_at > INTERVAL 10 MINUTE) AS n_late,
       max(epoch_us(received_at) - epoch_us(sent_at)) AS max_delay_us
FROM broker_frames f JOIN @decode_messages USING (seq)
GROUP BY ALL
