-- NAME=NUMBER elements of the data lists, per UTC hour, device and metric.
WITH once AS (
  SELECT any_value(arrival_ts) AS arrival_ts, any_value(payload) AS payload
  FROM device_records GROUP BY shard_id, seq_no
), rec AS (
  SELECT make_timestamptz((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS hour,
         json_extract_string(payload, '$.device_token') AS device_token,
         unnest(json_extract_string(payload, '$.data[*]')) AS element
  FROM once WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
), found AS (
  SELECT hour, device_token, split_part(element, '=', 1) AS metric,
         CAST(substr(element, strpos(element, '=') + 1) AS DOUBLE) AS value
  FROM rec WHERE regexp_full_match(element, '[^=]+=-?[0-9]+([.][0-9]+)?', 's')
)
SELECT hour, device_token, metric, count(*) AS readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM found GROUP BY hour, device_token, metric
