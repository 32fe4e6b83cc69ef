SELECT DISTINCT * EXCLUDE (landed_on)
    REPLACE (trim(status, ' ') AS status, trim(channel, ' ') AS channel, trim(note, ' ') AS note)
FROM landed_transactions
