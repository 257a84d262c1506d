SELECT rate_date, currency, usd_per_unit, published_on, is_carried_forward,
       CAST(date_diff('day', published_on, rate_date) AS INTEGER) AS carried_days
FROM fx_filled
