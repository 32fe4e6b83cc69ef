SELECT transaction_id, updated_at, t.customer_id, transaction_amount, customer_name, region,
       c.customer_id IS NOT NULL AS is_matched
FROM landed_transactions t
LEFT JOIN (SELECT * FROM landed_customers QUALIFY landed_on = max(landed_on) OVER ()) c ON t.customer_id = c.customer_id
