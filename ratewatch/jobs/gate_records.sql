-- The state each record finds, by running counts over the whole order: 5-minute windows, db 100, device 20, 300 s lifetime.
WITH once AS (
  SELECT shard_id, seq_no, any_value(arrival_ts) AS arrival_ts, any_value(payload) AS payload
  FROM device_records GROUP BY shard_id, seq_no
), rec AS (
  SELECT shard_id, seq_no, arrival_ts, epoch_us(arrival_ts) AS us, epoch_us(arrival_ts) // 300000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM once
), counted AS (
  SELECT *, count(device_token) OVER (PARTITION BY wb ORDER BY us, shard_id, seq_no ROWS UNBOUNDED PRECEDING) AS db_count,
         count(*) OVER (PARTITION BY wb, device_token ORDER BY us, shard_id, seq_no ROWS UNBOUNDED PRECEDING) AS device_count,
         (us // 1000000 + 300) * 1000000 AS expires
  FROM rec
), gated AS (
  SELECT shard_id, seq_no, arrival_ts,
         coalesce(lag(db_count) OVER everyone > 100 AND lag(expires) OVER everyone > us, false) AS db_blocked,
         coalesce(lag(device_count) OVER device > 20 AND lag(expires) OVER device > us, false) AS device_blocked
  FROM counted
  WINDOW everyone AS (ORDER BY us, shard_id, seq_no), device AS (PARTITION BY device_token ORDER BY us, shard_id, seq_no)
)
SELECT *, NOT db_blocked AND NOT device_blocked AS admitted FROM gated
