-- One notification per batch, key and window of the changelog after replays.
WITH eff AS (
  SELECT * FROM state_writes w
  WHERE attempt = (SELECT max(attempt) FROM state_writes x WHERE x.batch_id = w.batch_id)
)
SELECT batch_id, id, window_begin,
       '{"type":"rate_window","begin":"' || strftime(make_timestamp(window_begin * 1000000), '%Y-%m-%dT%H:%M:%S')
       || '","end":"' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%dT%H:%M:%S')
       || '","count":' || accumulate || '}' AS payload
FROM eff
QUALIFY row_number() OVER (PARTITION BY batch_id, id, window_begin ORDER BY accumulate DESC, write_id DESC) = 1
