-- Whole epoch seconds of arrival, rounded down.
SELECT seq_no, arrival_ts, (epoch_us(arrival_ts) - epoch_us(arrival_ts) % 1000000) // 1000000 AS epoch_seconds FROM device_records
