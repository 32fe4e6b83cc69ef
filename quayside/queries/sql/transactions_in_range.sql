SELECT transaction_id, customer_id, transaction_amount, updated_at, landed_on
FROM landed_transactions
WHERE landed_on BETWEEN DATE '2023-12-28' AND DATE '2024-02-03'
