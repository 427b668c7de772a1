-- Expiry of each write (stamp + 300 s) and whether it is live at 1780660800.
SELECT write_id, create_timestamp + 300 AS expires_at, create_timestamp + 300 > 1780660800 AS live
FROM state_writes
