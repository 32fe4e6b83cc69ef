WITH judged AS (
    SELECT loaded_at::DATE AS load_date, CASE
        WHEN row_number() OVER (
            PARTITION BY transaction_id, customer_id, product_id, transaction_amount, quantity, transaction_date,
                         updated_at
            ORDER BY loaded_at
        ) > 1 THEN 'repeated'
        WHEN EXISTS (
            FROM landed_transactions s
            WHERE s.transaction_id IS NOT DISTINCT FROM t.transaction_id
              AND s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.product_id IS NOT DISTINCT FROM t.product_id
              AND s.transaction_amount IS NOT DISTINCT FROM t.transaction_amount
              AND s.quantity IS NOT DISTINCT FROM t.quantity AND s.updated_at IS NOT DISTINCT FROM t.updated_at
              AND s.transaction_date IS NOT DISTINCT FROM t.transaction_date
        ) THEN 'faithful'
        WHEN transaction_id IN (SELECT transaction_id FROM landed_transactions) THEN 'altered'
        ELSE 'unknown' END AS verdict
    FROM warehouse_transactions t
)
SELECT load_date, count(*) AS loaded_rows, count(*) FILTER (verdict = 'repeated') AS repeated_rows,
       count(*) FILTER (verdict = 'faithful') AS faithful_rows, count(*) FILTER (verdict = 'altered') AS altered_rows,
       count(*) FILTER (verdict = 'unknown') AS unknown_rows
FROM judged
GROUP BY load_date
