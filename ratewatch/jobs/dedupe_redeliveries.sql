-- One row per (shard_id, seq_no); copies agree in every column.
SELECT DISTINCT seq_no, shard_id, partition_key, arrival_ts, payload FROM device_records
