SELECT * FROM dim_fx_daily
