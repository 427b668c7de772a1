-- The state changelog after replays: rows of each batch's highest attempt.
SELECT write_id, batch_id, id, window_begin, window_end, accumulate, is_over_threshold,
       create_timestamp, expired_at
FROM state_writes w
WHERE attempt = (SELECT max(attempt) FROM state_writes x WHERE x.batch_id = w.batch_id)
