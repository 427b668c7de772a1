-- Latest state per id with the loaded settings: 5-minute windows, db 800, device 25.
SELECT * FROM (
WITH rec AS (
  SELECT epoch_us(arrival_ts) AS us,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
), w AS (
  SELECT us // 1000000 AS t, (us - us % 300000000) // 1000000 AS wb, device_token FROM rec
), db AS (
  SELECT 'db' AS id, wb, count(device_token) AS n, max(t) AS t, 800 AS threshold FROM w GROUP BY wb
), dev AS (
  SELECT 'device#' || coalesce(device_token, 'None') AS id, wb, count(*) AS n, max(t) AS t, 25 AS threshold
  FROM w GROUP BY wb, device_token
), merged AS (
  SELECT * FROM db
  UNION ALL
  SELECT id, wb, n, t, threshold FROM dev
  QUALIFY row_number() OVER (PARTITION BY id, wb ORDER BY n DESC, t DESC) = 1
)
SELECT id, wb AS window_begin, wb + 300 AS window_end, CAST(n AS BIGINT) AS accumulate,
       n > threshold AS is_over_threshold, t AS create_timestamp, t + 300 AS expired_at
FROM merged
) cl
QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_begin DESC, accumulate DESC) = 1
