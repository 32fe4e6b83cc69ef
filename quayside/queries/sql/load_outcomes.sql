SELECT transaction_id, updated_at, min(landed_on) AS first_landed_on, min(loaded_at) AS first_loaded_at,
       CASE WHEN first_loaded_at IS NULL THEN 'not_loaded'
            WHEN first_loaded_at < first_landed_on + INTERVAL 48 HOURS THEN 'on_time' ELSE 'late' END AS outcome
FROM landed_transactions LEFT JOIN warehouse_transactions USING (transaction_id, updated_at)
WHERE transaction_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY transaction_id, updated_at
