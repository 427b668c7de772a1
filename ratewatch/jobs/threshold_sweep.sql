-- Device windows and devices over each candidate threshold.
WITH rec AS (
  SELECT *, epoch_us(arrival_ts) AS us,
         (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 300000000) // 1000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
)
, g AS (SELECT wb, device_token, count(*) AS n FROM rec GROUP BY wb, device_token)
SELECT CAST(t AS BIGINT) AS threshold, count(n) AS over_windows,
       count(DISTINCT coalesce(device_token, chr(0) || 'null')) FILTER (WHERE n IS NOT NULL) AS devices
FROM (VALUES (5), (10), (20), (50), (100), (200), (500), (1000)) AS th(t)
LEFT JOIN g ON g.n > th.t
GROUP BY t
