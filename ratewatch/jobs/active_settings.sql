-- Newest valid version of the 'breaker' document, latest stored among equal versions.
SELECT b.setting_id, b.version,
       CAST(json_extract(b.value, '$.trigger_interval_sec') AS DOUBLE)::BIGINT AS trigger_interval_sec,
       CAST(json_extract(b.value, '$.window_size_minute') AS DOUBLE)::BIGINT AS window_size_minute,
       CAST(json_extract(b.value, '$.db_threshold') AS DOUBLE)::BIGINT AS db_threshold,
       CAST(json_extract(b.value, '$.device_threshold') AS DOUBLE)::BIGINT AS device_threshold
FROM breaker_settings b JOIN (
WITH s AS (
  SELECT setting_id, param_name, version,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM breaker_settings
), checked AS (
  SELECT setting_id, param_name, version,
    CASE WHEN NOT is_obj THEN 'not_json' ELSE coalesce(
      CASE WHEN NOT json_exists(value, '$.trigger_interval_sec') THEN 'missing:trigger_interval_sec'
           WHEN coalesce(json_type(value, '$.trigger_interval_sec'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'type:trigger_interval_sec'
           WHEN CAST(json_extract(value, '$.trigger_interval_sec') AS DOUBLE) <= 0 THEN 'range:trigger_interval_sec' END,
      CASE WHEN NOT json_exists(value, '$.window_size_minute') THEN 'missing:window_size_minute'
           WHEN coalesce(json_type(value, '$.window_size_minute'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'type:window_size_minute'
           WHEN CAST(json_extract(value, '$.window_size_minute') AS DOUBLE) <= 0
             OR CAST(json_extract(value, '$.window_size_minute') AS DOUBLE) <> floor(CAST(json_extract(value, '$.window_size_minute') AS DOUBLE))
             THEN 'range:window_size_minute' END,
      CASE WHEN NOT json_exists(value, '$.db_threshold') THEN 'missing:db_threshold'
           WHEN coalesce(json_type(value, '$.db_threshold'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'type:db_threshold'
           WHEN CAST(json_extract(value, '$.db_threshold') AS DOUBLE) < 0
             OR CAST(json_extract(value, '$.db_threshold') AS DOUBLE) <> floor(CAST(json_extract(value, '$.db_threshold') AS DOUBLE))
             THEN 'range:db_threshold' END,
      CASE WHEN NOT json_exists(value, '$.device_threshold') THEN 'missing:device_threshold'
           WHEN coalesce(json_type(value, '$.device_threshold'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'type:device_threshold'
           WHEN CAST(json_extract(value, '$.device_threshold') AS DOUBLE) < 0
             OR CAST(json_extract(value, '$.device_threshold') AS DOUBLE) <> floor(CAST(json_extract(value, '$.device_threshold') AS DOUBLE))
             THEN 'range:device_threshold' END)
    END AS reason
  FROM s
)
SELECT setting_id, param_name, version, reason IS NULL AS valid, reason FROM checked
) v ON b.setting_id = v.setting_id
WHERE v.valid AND b.param_name = 'breaker'
ORDER BY b.version DESC, b.updated_at DESC
LIMIT 1
