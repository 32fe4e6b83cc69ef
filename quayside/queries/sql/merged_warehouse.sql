WITH stored AS (
    SELECT * FROM warehouse_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST
    ) = 1
),
differing AS (
    SELECT * EXCLUDE (status, channel, note, landed_on) FROM current_sales WHERE transaction_id IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (loaded_at) FROM stored
),
written AS (
    SELECT d.*, TIMESTAMP '2024-04-05 06:00:00' AS loaded_at, if(s.loaded_at IS NULL, 'inserted', 'updated') AS action
    FROM differing d LEFT JOIN stored s USING (transaction_id)
    WHERE s.updated_at IS NULL OR d.updated_at >= s.updated_at
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN written USING (transaction_id)
