-- Resume position and pending input per shard of the stream.
WITH pos AS (SELECT shard_id, max(end_seq_no) AS resume_after_seq_no FROM stream_offsets GROUP BY shard_id)
SELECT d.shard_id, max(pos.resume_after_seq_no) AS resume_after_seq_no,
       count(*) FILTER (WHERE pos.resume_after_seq_no IS NULL OR d.seq_no > pos.resume_after_seq_no) AS pending_records,
       min(d.arrival_ts) FILTER (WHERE pos.resume_after_seq_no IS NULL OR d.seq_no > pos.resume_after_seq_no) AS first_pending_arrival
FROM device_records d LEFT JOIN pos USING (shard_id)
GROUP BY d.shard_id
