WITH calendar AS (
    SELECT unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY))::DATE AS landed_on
    FROM landed_transactions
),
days AS (
    SELECT c.landed_on, count(t.landed_on) AS row_count, max(updated_at) AS newest
    FROM calendar c LEFT JOIN landed_transactions t ON c.landed_on = t.landed_on
    GROUP BY ALL
),
baselines AS (
    SELECT *, (SELECT if(count(*) = 14, median(e.row_count), NULL) FROM days e
               WHERE d.landed_on - e.landed_on BETWEEN 1 AND 14) AS baseline
    FROM days d
)
SELECT landed_on, row_count, baseline,
       CASE WHEN row_count = 0 THEN 'missing' WHEN baseline IS NULL THEN 'unknown'
            WHEN row_count > 1.75 * baseline THEN 'spike' WHEN row_count < baseline / 2 THEN 'drop' ELSE 'ok' END
                AS verdict,
       max(newest) OVER (ORDER BY landed_on) AS newest_update
FROM baselines
