WITH counts(dataset, name, total_count, good) AS (
    SELECT 'landed_transactions', 'customer_id', count(*),
           count(*) FILTER (customer_id IN (SELECT customer_id FROM landed_customers))
    FROM landed_transactions
    UNION ALL
    SELECT 'landed_transactions', 'product_id', count(*),
           count(*) FILTER (product_id IN (SELECT product_id FROM landed_products))
    FROM landed_transactions
    UNION ALL
    SELECT 'warehouse_transactions', 'transaction_id', count(*),
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM landed_transactions))
    FROM warehouse_transactions
)
SELECT dataset, 'referential_' || name AS rule_name, good = total_count AS passed, total_count - good AS failed_count,
       total_count, if(total_count = 0, 1, (20000 * good + total_count) // (2 * total_count) / 10000) AS pass_rate,
       'ERROR' AS severity, failed_count || ' values in ''' || name || ''' not found in reference dataset' AS details
FROM counts
