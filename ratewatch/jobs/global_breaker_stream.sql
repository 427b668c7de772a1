-- Final global emission per 5-minute window: count, flag (threshold 100) and stamp.
WITH rec AS (
  SELECT *, epoch_us(arrival_ts) AS us,
         (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 300000000) // 1000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
)
SELECT wb AS window_begin, wb + 300 AS window_end, count(device_token) AS accumulate,
       count(device_token) > 100 AS is_over_threshold, max(us) // 1000000 AS create_timestamp
FROM rec GROUP BY wb
