-- Epoch-aligned 7-minute window of each record.
SELECT seq_no, arrival_ts,
       {'start': make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 420000000),
        'end': make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 420000000 + 420000000)} AS window
FROM device_records
