-- Per batch: writes, landed, and rejected by the strictly-newer-stamp rule.
WITH x AS (
  SELECT batch_id, create_timestamp AS ts,
         row_number() OVER (PARTITION BY id ORDER BY write_id) AS rn,
         max(create_timestamp) OVER (PARTITION BY id ORDER BY write_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM state_writes
), o AS (
  SELECT batch_id,
         CASE WHEN rn = 1 THEN 'landed' WHEN ts IS NULL THEN 'no_stamp'
              WHEN stored IS NULL OR ts > stored THEN 'landed'
              WHEN ts = stored THEN 'equal' ELSE 'older' END AS outcome
  FROM x
)
SELECT batch_id, count(*) AS writes,
       count(*) FILTER (WHERE outcome = 'landed') AS landed,
       count(*) FILTER (WHERE outcome = 'equal') AS rejected_equal,
       count(*) FILTER (WHERE outcome = 'older') AS rejected_older,
       count(*) FILTER (WHERE outcome = 'no_stamp') AS rejected_no_stamp
FROM o GROUP BY batch_id
