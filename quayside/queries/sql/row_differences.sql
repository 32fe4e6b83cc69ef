WITH pairs AS (
    SELECT transaction_id, count(s.landed_on) AS source_rows, count(t.loaded_at) AS target_rows, max(concat_ws(',',
        CASE WHEN s.customer_id IS DISTINCT FROM t.customer_id THEN 'customer_id' END,
        CASE WHEN s.product_id IS DISTINCT FROM t.product_id THEN 'product_id' END,
        CASE WHEN s.transaction_amount IS DISTINCT FROM t.transaction_amount THEN 'transaction_amount' END,
        CASE WHEN s.quantity IS DISTINCT FROM t.quantity THEN 'quantity' END,
        CASE WHEN s.transaction_date IS DISTINCT FROM t.transaction_date THEN 'transaction_date' END,
        CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END
    )) AS changes
    FROM current_sales s FULL JOIN warehouse_transactions t USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT transaction_id,
       CASE WHEN target_rows = 0 THEN 'missing_in_target' WHEN source_rows = 0 THEN 'missing_in_source'
            WHEN target_rows > 1 THEN 'repeated_in_target' WHEN changes <> '' THEN 'changed' END AS problem,
       target_rows, if(problem = 'changed', changes, NULL) AS changed_columns
FROM pairs
WHERE problem IS NOT NULL
