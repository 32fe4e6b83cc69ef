WITH lags AS (
    SELECT date_trunc('month', updated_at)::DATE AS month_start,
           (min(landed_on) - updated_at::DATE)::INTEGER AS lag_days
    FROM landed_transactions
    WHERE transaction_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY transaction_id, updated_at
)
SELECT DISTINCT month_start, lag_days, count(*) OVER (PARTITION BY month_start, lag_days) AS version_count,
       cume_dist() OVER (PARTITION BY month_start ORDER BY lag_days) AS cumulative_share
FROM lags
