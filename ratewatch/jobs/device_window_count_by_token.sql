-- Records per 5-minute window and token (the full count of each group).
WITH rec AS (
  SELECT *, epoch_us(arrival_ts) AS us,
         (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 300000000) // 1000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
)
SELECT wb AS window_begin, device_token, count(*) AS accumulate FROM rec GROUP BY wb, device_token
