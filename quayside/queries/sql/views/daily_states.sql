-- Each transaction's latest row as of every day on which it landed.
SELECT d.landed_on AS as_of, t.*
FROM (SELECT DISTINCT transaction_id, landed_on FROM landed_transactions) d
JOIN landed_transactions t ON t.transaction_id IS NOT DISTINCT FROM d.transaction_id AND t.landed_on <= d.landed_on
QUALIFY row_number() OVER (
    PARTITION BY d.transaction_id, d.landed_on
    ORDER BY updated_at DESC NULLS LAST, t.landed_on DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST
) = 1
