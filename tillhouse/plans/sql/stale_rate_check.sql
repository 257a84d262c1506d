SELECT 'error' AS severity, 'FX rate not stale (carried > 5 days)' AS check_name,
       (SELECT count(*) FROM dim_fx_daily WHERE date_diff('day', published_on, rate_date) > 5) AS failures
