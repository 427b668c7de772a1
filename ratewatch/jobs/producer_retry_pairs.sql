-- Records whose previous record with the same key and payload came at most 30 s earlier.
WITH r AS (SELECT DISTINCT * FROM device_records WHERE payload IS NOT NULL),
o AS (
  SELECT *, lag(seq_no) OVER w AS prev_seq, lag(arrival_ts) OVER w AS prev_ts
  FROM r WINDOW w AS (PARTITION BY partition_key, payload ORDER BY arrival_ts, seq_no)
)
SELECT shard_id, seq_no, prev_seq AS previous_seq_no, (epoch_us(arrival_ts) - epoch_us(prev_ts)) // 1000 AS gap_ms
FROM o WHERE prev_seq IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(prev_ts) <= 30000000
