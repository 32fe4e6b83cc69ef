WITH early AS (SELECT * FROM landed_transactions WHERE landed_on < DATE '2024-03-01')
SELECT * EXCLUDE (status, channel, note, landed_on)
FROM (
    SELECT 1 AS run_no, *, NULL::TIMESTAMP AS mark_used FROM early
    UNION ALL
    SELECT 2, *, (SELECT max(updated_at) FROM early) FROM landed_transactions
)
WHERE coalesce(updated_at > mark_used - INTERVAL 72 HOURS, true)
