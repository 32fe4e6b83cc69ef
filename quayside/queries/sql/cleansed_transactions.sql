SELECT DISTINCT * REPLACE (trim(status, ' ') AS status, trim(channel, ' ') AS channel, trim(note, ' ') AS note),
       TIMESTAMP '2024-04-05 06:00:00' AS _ingestion_ts, 'dev' AS _source_env
FROM landed_transactions
