SELECT rate_date, currency FROM fx_grid
