SELECT transaction_id, customer_id, product_id, transaction_amount, quantity, transaction_date, updated_at
FROM landed_transactions
QUALIFY row_number() OVER (
    PARTITION BY customer_id, product_id
    ORDER BY transaction_date DESC NULLS LAST, updated_at DESC NULLS LAST, transaction_id DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST
) = 1
