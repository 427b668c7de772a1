-- Records and distinct partition keys per shard and arrival minute.
SELECT shard_id, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 60000000) AS minute,
       count(*) AS records, count(DISTINCT partition_key) AS distinct_keys
FROM device_records GROUP BY 1, 2
