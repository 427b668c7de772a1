-- Device windows with over five times the mean of the device's windows 5 minutes to a day earlier, of which there are five or more.
WITH rec AS (
  SELECT (epoch_us(arrival_ts) // 300000000) * 300 AS window_begin,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
), counts AS (
  SELECT device_token, window_begin, count(*) AS accumulate FROM rec WHERE device_token IS NOT NULL GROUP BY ALL
)
SELECT c.device_token, c.window_begin, any_value(c.accumulate) AS accumulate, count(*) AS baseline_windows,
       avg(b.accumulate) AS baseline_mean
FROM counts c JOIN counts b ON b.device_token = c.device_token
     AND b.window_begin BETWEEN c.window_begin - 86400 AND c.window_begin - 300
GROUP BY c.device_token, c.window_begin
HAVING count(*) >= 5 AND any_value(c.accumulate) * count(*) > 5 * sum(b.accumulate)
