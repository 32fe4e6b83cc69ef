SELECT landed_on, count(*) AS row_count, coalesce(sum(transaction_amount), 0) AS amount_sum, count(*) AS manifest_count
FROM landed_transactions
GROUP BY landed_on
