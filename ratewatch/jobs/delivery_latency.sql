-- Producer-to-stream latency per shard and UTC hour from the payload's sent_at (epoch ms).
WITH o AS (
  SELECT shard_id, arrival_ts,
         CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS obj
  FROM device_records
), r AS (
  SELECT shard_id, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 3600000000) AS hour,
         epoch_us(arrival_ts) // 1000 - CASE WHEN json_type(obj, '$.sent_at') IN ('UBIGINT', 'BIGINT')
                                     THEN CAST(json_extract(obj, '$.sent_at') AS BIGINT) END AS lat
  FROM o
)
SELECT shard_id, hour, count(*) AS records, count(lat) AS with_sent_at, min(lat) AS min_latency_ms,
       max(lat) AS max_latency_ms, count(*) FILTER (WHERE lat < 0) AS clock_ahead
FROM r GROUP BY shard_id, hour
