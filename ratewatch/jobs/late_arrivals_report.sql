-- Records more than 300 s behind the latest arrival of earlier records of their shard.
WITH r AS (SELECT DISTINCT shard_id, seq_no, arrival_ts FROM device_records),
m AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY shard_id ORDER BY seq_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r
)
SELECT shard_id, seq_no, arrival_ts, (epoch_us(prev_max) - epoch_us(arrival_ts)) / 1e6 AS lag_seconds
FROM m WHERE epoch_us(prev_max) - epoch_us(arrival_ts) > 300000000
