SELECT * FROM dim_venue
