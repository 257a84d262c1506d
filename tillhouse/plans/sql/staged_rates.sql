SELECT as_of AS rate_date, base_ccy AS currency, CAST(usd_per_unit AS DECIMAL(18,6)) AS usd_per_unit
FROM rates_daily WHERE quote_ccy = 'USD'
