-- State that the long-running service ends with: the latest rows under the active settings
-- (5-minute windows, db 800, device 25) upserted into the exported state.
WITH raw AS (
  SELECT id, accumulate, is_over_threshold,
         CASE WHEN regexp_full_match(trim(window_begin), '[+-]?[0-9]+') THEN TRY_CAST(trim(window_begin) AS BIGINT) END AS wb,
         CASE WHEN regexp_full_match(trim(winddow_end), '[+-]?[0-9]+') THEN TRY_CAST(trim(winddow_end) AS BIGINT) END AS we,
         CASE WHEN regexp_full_match(trim(create_timestamp), '[+-]?[0-9]+') THEN TRY_CAST(trim(create_timestamp) AS BIGINT) END AS ct,
         CASE WHEN regexp_full_match(trim(expiredAt), '[+-]?[0-9]+') THEN TRY_CAST(trim(expiredAt) AS BIGINT) END AS ex
  FROM breaker_state
), stored AS (
  SELECT id,
         CASE WHEN wb >= 100000000000 THEN wb // 1000 ELSE wb END AS window_begin,
         CASE WHEN we >= 100000000000 THEN we // 1000 ELSE we END AS window_end,
         accumulate, is_over_threshold,
         CASE WHEN ct >= 100000000000 THEN ct // 1000 ELSE ct END AS create_timestamp,
         CASE WHEN ex >= 100000000000 THEN ex // 1000 ELSE ex END AS expired_at
  FROM raw
), new_state AS (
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
), j AS (
  SELECT s.id AS s_id, s.window_begin AS s_window_begin, s.window_end AS s_window_end, s.accumulate AS s_accumulate, s.is_over_threshold AS s_is_over_threshold, s.create_timestamp AS s_create_timestamp, s.expired_at AS s_expired_at, n.id AS n_id, n.window_begin AS n_window_begin, n.window_end AS n_window_end, n.accumulate AS n_accumulate, n.is_over_threshold AS n_is_over_threshold, n.create_timestamp AS n_create_timestamp, n.expired_at AS n_expired_at,
         s.id IS NULL OR (n.id IS NOT NULL AND (s.create_timestamp IS NULL
         OR s.create_timestamp < n.create_timestamp)) AS take_new
  FROM stored s FULL OUTER JOIN new_state n ON s.id = n.id
)
SELECT CASE WHEN take_new THEN n_id ELSE s_id END AS id,
       CASE WHEN take_new THEN n_window_begin ELSE s_window_begin END AS window_begin,
       CASE WHEN take_new THEN n_window_end ELSE s_window_end END AS window_end,
       CASE WHEN take_new THEN n_accumulate ELSE s_accumulate END AS accumulate,
       CASE WHEN take_new THEN n_is_over_threshold ELSE s_is_over_threshold END AS is_over_threshold,
       CASE WHEN take_new THEN n_create_timestamp ELSE s_create_timestamp END AS create_timestamp,
       CASE WHEN take_new THEN n_expired_at ELSE s_expired_at END AS expired_at
FROM j
