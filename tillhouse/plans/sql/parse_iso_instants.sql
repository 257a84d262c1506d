SELECT movement_key, paid_at_utc FROM mv
