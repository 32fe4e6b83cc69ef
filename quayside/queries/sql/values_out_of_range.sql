WITH counts(dataset, name, low, high, total_count, failed_count) AS (
    SELECT 'landed_transactions', 'transaction_amount', 0, 1000000, count(*),
           count(*) FILTER (transaction_amount NOT BETWEEN 0 AND 1000000)
    FROM landed_transactions
    UNION ALL
    SELECT 'landed_transactions', 'quantity', 1, 1000, count(*), count(*) FILTER (quantity NOT BETWEEN 1 AND 1000)
    FROM landed_transactions
    UNION ALL
    SELECT 'landed_products', 'list_price', 0, 9999, count(*),
           count(*) FILTER (list_price NOT BETWEEN 0 AND 9999 AND NOT isnan(list_price))
    FROM landed_products
)
SELECT dataset, concat_ws('_', 'range', name, low, high) AS rule_name, failed_count = 0 AS passed, failed_count,
       total_count,
       if(total_count = 0, 1, (20001 * total_count - 20000 * failed_count) // (2 * total_count) / 10000) AS pass_rate,
       'ERROR' AS severity, format('{} values outside [{}, {}] in ''{}''', failed_count, low, high, name) AS details
FROM counts
