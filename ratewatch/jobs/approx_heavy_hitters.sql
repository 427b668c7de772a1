-- Tokens with at least 1% of their UTC day's attributed records, with exact counts.
WITH c AS (
  SELECT CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS day,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token
  FROM device_records
), n AS (SELECT day, device_token, count(*) AS n FROM c WHERE device_token IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS total FROM n GROUP BY day)
SELECT day, device_token, CAST(n AS DOUBLE) AS est_records FROM n JOIN t USING (day) WHERE n >= total * 0.01
