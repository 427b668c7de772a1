-- Deliveries the breaker cannot use, with the first reason that applies.
SELECT * FROM (
  SELECT seq_no, shard_id, arrival_ts,
         CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'unparseable'
              WHEN json_extract_string(payload, '$.device_token') IS NULL THEN 'no_token'
              WHEN json_type(payload, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'bad_data' END AS reason
  FROM device_records
) WHERE reason IS NOT NULL
