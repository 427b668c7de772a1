-- Per key the write with the greatest (window_begin, accumulate), ties to the smallest write_id.
SELECT write_id, id, window_begin, window_end, accumulate, is_over_threshold, create_timestamp, expired_at
FROM state_writes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY window_begin DESC, accumulate DESC, write_id) = 1
