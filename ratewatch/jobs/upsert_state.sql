-- Writes applied in write_id order; a write lands when it is the key's first, or
-- its stamp is above every earlier stamp of the key. The last landed write stays.
WITH x AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_id) AS rn,
         max(create_timestamp) OVER (PARTITION BY id ORDER BY write_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM state_writes
), landed AS (
  SELECT * FROM x
  WHERE rn = 1 OR (create_timestamp IS NOT NULL AND (prev_max IS NULL OR create_timestamp > prev_max))
)
SELECT write_id, id, window_begin, window_end, accumulate, is_over_threshold, create_timestamp, expired_at
FROM landed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_id DESC) = 1
