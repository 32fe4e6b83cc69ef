SELECT *, TIMESTAMP '2024-04-05 06:00:00' AS _processed_ts FROM daily_totals
