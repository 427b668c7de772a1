-- Per shard: deliveries inside some committed range, skipped below the resume position, and pending above it.
WITH pos AS (SELECT shard_id, max(end_seq_no) AS resume_after_seq_no FROM stream_offsets GROUP BY shard_id),
r AS (
  SELECT d.shard_id, d.seq_no, pos.resume_after_seq_no,
         EXISTS (SELECT 1 FROM stream_offsets o WHERE o.shard_id = d.shard_id
                 AND d.seq_no BETWEEN o.start_seq_no AND o.end_seq_no) AS covered
  FROM device_records d LEFT JOIN pos USING (shard_id)
)
SELECT shard_id, max(resume_after_seq_no) AS resume_after_seq_no, count(*) AS records,
       count(*) FILTER (WHERE covered) AS committed_records,
       count(*) FILTER (WHERE NOT covered AND resume_after_seq_no IS NOT NULL AND seq_no <= resume_after_seq_no) AS skipped_records,
       count(*) FILTER (WHERE resume_after_seq_no IS NULL OR seq_no > resume_after_seq_no) AS pending_records
FROM r GROUP BY shard_id
