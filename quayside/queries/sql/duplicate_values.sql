WITH counts(dataset, name, total_count, good) AS (
    SELECT 'landed_transactions', 'transaction_id', count(*), count(DISTINCT transaction_id) FROM landed_transactions
    UNION ALL
    SELECT 'warehouse_transactions', 'transaction_id', count(*), count(DISTINCT transaction_id)
    FROM warehouse_transactions
    UNION ALL
    SELECT 'landed_customers', 'email', count(*), count(DISTINCT email) FROM landed_customers
    UNION ALL
    SELECT 'landed_products', 'product_id', count(*), count(DISTINCT product_id) FROM landed_products
)
SELECT dataset, 'unique_' || name AS rule_name, good = total_count AS passed, total_count - good AS failed_count,
       total_count, if(total_count = 0, 1, (20000 * good + total_count) // (2 * total_count) / 10000) AS pass_rate,
       'ERROR' AS severity, failed_count || ' duplicate values found in ''' || name || '''' AS details
FROM counts
