SELECT 'missing_in_target' AS direction, transaction_id, count(*) AS row_count
FROM landed_transactions ANTI JOIN warehouse_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'missing_in_source', transaction_id, count(*)
FROM warehouse_transactions ANTI JOIN landed_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY ALL
