WITH counts AS (
    SELECT landed_on, count(*) AS total_count, count(customer_id) AS not_null_customer_id,
           count(DISTINCT transaction_id) AS unique_transaction_id,
           count(*) FILTER (coalesce(transaction_amount BETWEEN 0 AND 1000000, true))
               AS range_transaction_amount_0_1000000,
           count(*) FILTER (product_id IN (SELECT product_id FROM landed_products)) AS referential_product_id
    FROM landed_transactions
    GROUP BY landed_on
)
SELECT landed_on, rule_name, total_count - good AS failed_count, total_count,
       (20000 * good + total_count) // (2 * total_count) / 10000 AS pass_rate,
       100 * good < 99 * total_count AS below_target
FROM counts UNPIVOT (good FOR rule_name IN (COLUMNS(* EXCLUDE (landed_on, total_count))))
