-- Records of every committed range and how long they waited for the commit.
WITH ranges AS (
  SELECT batch_id, shard_id, start_seq_no, end_seq_no, min(epoch_us(committed_at)) AS committed
  FROM stream_offsets GROUP BY ALL
), once AS (
  SELECT shard_id, seq_no, min(epoch_us(arrival_ts)) AS arrived FROM device_records GROUP BY ALL
)
SELECT batch_id, r.shard_id, start_seq_no, end_seq_no, count(o.seq_no) AS records,
       CAST(floor(min(committed - arrived) / 1000) AS BIGINT) AS shortest_wait_ms,
       CAST(floor(max(committed - arrived) / 1000) AS BIGINT) AS longest_wait_ms,
       count(*) FILTER (committed - arrived > 300000000) AS stale_records
FROM ranges r LEFT JOIN once o ON o.shard_id = r.shard_id AND o.seq_no BETWEEN start_seq_no AND end_seq_no
GROUP BY batch_id, r.shard_id, start_seq_no, end_seq_no
