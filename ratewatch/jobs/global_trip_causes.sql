-- Devices to block, busiest first, in each 5-minute window with over 100 records that carry a token.
WITH rec AS (
  SELECT (epoch_us(arrival_ts) // 300000000) * 300 AS window_begin,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
), counts AS (
  SELECT window_begin, device_token, count(*) AS records FROM rec WHERE device_token IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER busiest AS rank,
         sum(records) OVER (PARTITION BY window_begin) - sum(records) OVER (busiest ROWS UNBOUNDED PRECEDING) AS remaining
  FROM counts WINDOW busiest AS (PARTITION BY window_begin ORDER BY records DESC, device_token)
)
SELECT window_begin, CAST(rank AS INTEGER) AS rank, device_token, records, CAST(remaining AS BIGINT) AS remaining
FROM ranked WHERE remaining + records > 100
