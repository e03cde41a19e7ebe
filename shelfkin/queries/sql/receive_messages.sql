SELECT seq, f.queue, headers, title, fields, received_at
FROM @decode_messages JOIN broker_frames f USING (seq)
WHERE outcome = 'ok'
