WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, updated_at) - to_hours(unnest(if(updated_at IS NULL, [0], [0, 6, 12, 18])))
               AS window_start,
           transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL AS null_key,
           transaction_amount NOT BETWEEN 0 AND 1000000 AS bad_amount
    FROM landed_transactions
)
SELECT window_start, count(*) AS total_count, count(*) FILTER (null_key) AS null_keys,
       count(*) FILTER (bad_amount) AS bad_amounts, count(*) FILTER (null_key OR bad_amount) AS failed_count,
       20 * failed_count > total_count AS alert
FROM placed
GROUP BY window_start
