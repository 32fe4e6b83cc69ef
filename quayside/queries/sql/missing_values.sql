WITH counts AS (
    SELECT 'landed_transactions' AS dataset, count(*) AS total_count, count(COLUMNS(*)) FROM landed_transactions
    UNION ALL BY NAME
    SELECT 'landed_customers' AS dataset, count(*) AS total_count, count(COLUMNS(*)) FROM landed_customers
    UNION ALL BY NAME
    SELECT 'landed_products' AS dataset, count(*) AS total_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(list_price), NULL, list_price) AS list_price) FROM landed_products)
)
SELECT dataset, 'not_null_' || name AS rule_name, filled = total_count AS passed, total_count - filled AS failed_count,
       total_count, if(total_count = 0, 1, (20000 * filled + total_count) // (2 * total_count) / 10000) AS pass_rate,
       'ERROR' AS severity, failed_count || ' null values found in ''' || name || '''' AS details
FROM counts UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (dataset, total_count))))
