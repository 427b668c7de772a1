-- Changelog after replays, compacted to the greatest (window_begin, accumulate) per key.
WITH eff AS (
  SELECT * FROM state_writes w
  WHERE attempt = (SELECT max(attempt) FROM state_writes x WHERE x.batch_id = w.batch_id)
)
SELECT write_id, batch_id, id, window_begin, window_end, accumulate, is_over_threshold,
       create_timestamp, expired_at
FROM eff
QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_begin DESC, accumulate DESC, write_id) = 1
