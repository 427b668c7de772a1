-- Tokens seen per 5-minute window, one per record, nulls skipped.
WITH rec AS (
  SELECT *, epoch_us(arrival_ts) AS us,
         (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 300000000) // 1000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
)
SELECT wb AS window_begin, wb + 300 AS window_end,
       list_sort(coalesce(list(device_token) FILTER (WHERE device_token IS NOT NULL), [])) AS device_token_list
FROM rec GROUP BY wb
