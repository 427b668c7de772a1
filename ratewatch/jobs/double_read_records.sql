-- Records held by two or more different committed ranges of their shard.
WITH commits AS (SELECT DISTINCT shard_id, start_seq_no, end_seq_no FROM stream_offsets),
recs AS (SELECT DISTINCT shard_id, seq_no FROM device_records)
SELECT r.shard_id, r.seq_no, count(*) AS ranges
FROM recs r JOIN commits c ON r.shard_id = c.shard_id AND r.seq_no BETWEEN c.start_seq_no AND c.end_seq_no
GROUP BY r.shard_id, r.seq_no
HAVING count(*) >= 2
