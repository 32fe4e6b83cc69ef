SELECT *, TIMESTAMP '2024-04-05 06:00:00' AS _ingestion_ts FROM facts
