-- Every delivery of the stream as stored.
SELECT seq_no, shard_id, partition_key, arrival_ts, payload FROM device_records
