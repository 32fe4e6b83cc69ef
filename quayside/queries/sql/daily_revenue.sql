SELECT * FROM daily_totals
