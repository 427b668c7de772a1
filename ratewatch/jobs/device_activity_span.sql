-- First and last arrival, records and active windows per token.
WITH rec AS (
  SELECT *, epoch_us(arrival_ts) AS us,
         (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 300000000) // 1000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
)
SELECT device_token, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(*) AS records, count(DISTINCT wb) AS active_windows
FROM rec WHERE device_token IS NOT NULL GROUP BY device_token
