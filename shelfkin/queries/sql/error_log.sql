SELECT seq, f.queue, outcome AS reason, headers, body, received_at
FROM @decode_messages JOIN broker_frames f USING (seq)
WHERE outcome <> 'ok'
