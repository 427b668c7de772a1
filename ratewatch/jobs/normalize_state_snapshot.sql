-- The exported state in the typed schema, valid when all six attributes read.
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
)
SELECT *, window_begin IS NOT NULL AND window_end IS NOT NULL AND accumulate IS NOT NULL
          AND is_over_threshold IS NOT NULL AND create_timestamp IS NOT NULL AND expired_at IS NOT NULL AS valid
FROM stored
