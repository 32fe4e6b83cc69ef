-- The latest landed row of each transaction.
SELECT * FROM landed_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, landed_on DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST,
             status DESC NULLS LAST, channel DESC NULLS LAST, note DESC NULLS LAST
) = 1
