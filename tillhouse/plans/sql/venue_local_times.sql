SELECT reservation_key, version_seq, activity_start_utc, activity_start_local, booked_at_utc, booked_at_local,
       valid_from_utc, valid_from_local
FROM ver
