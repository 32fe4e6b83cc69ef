SELECT * EXCLUDE (status, channel, note, failed), failed = '' AS is_valid, failed AS failed_rules
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN transaction_id IS NULL THEN 'not_null_transaction_id' END,
        CASE WHEN transaction_amount NOT BETWEEN 0 AND 1000000 THEN 'range_transaction_amount_0_1000000' END,
        CASE WHEN (customer_id IN (SELECT customer_id FROM landed_customers)) IS NOT TRUE
            THEN 'referential_customer_id' END,
        CASE WHEN (product_id IN (SELECT product_id FROM landed_products)) IS NOT TRUE THEN 'referential_product_id' END
    ) AS failed
    FROM landed_transactions
)
