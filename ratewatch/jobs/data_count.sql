-- Number of data elements per record.
WITH rec AS (
  SELECT *, epoch_us(arrival_ts) AS us,
         (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 300000000) // 1000000 AS wb,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract_string(payload, '$.device_token') END AS device_token,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
              THEN json_extract_string(payload, '$.data[*]') END AS data
  FROM device_records
)
SELECT seq_no, device_token, CAST(len(data) AS INTEGER) AS data_count FROM rec
