SELECT feed, landed_on, source, 'landing/' || feed || strftime(landed_on, '/year=%Y/month=%m/day=%d') AS target,
       count(*) AS record_count, 'SUCCESS' AS status
FROM (
    SELECT 'transactions' AS feed, 'database' AS source, landed_on FROM landed_transactions
    UNION ALL SELECT 'customers', 'landed_customers', landed_on FROM landed_customers
    UNION ALL SELECT 'products', 'landed_products', landed_on FROM landed_products
)
GROUP BY ALL
