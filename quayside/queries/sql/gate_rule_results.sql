WITH counts AS (
    SELECT count(*) AS total_count, count(transaction_id) AS not_null_transaction_id,
           count(DISTINCT transaction_id) AS unique_transaction_id,
           count(*) FILTER (coalesce(transaction_amount BETWEEN 0 AND 1000000, true))
               AS range_transaction_amount_0_1000000
    FROM current_sales
)
SELECT rule_name, good = total_count AS passed, total_count - good AS failed_count, total_count,
       if(total_count = 0, 1, (20000 * good + total_count) // (2 * total_count) / 10000) AS pass_rate,
       'ERROR' AS severity,
       count(*) FILTER (good < total_count) OVER () AS critical_errors,
       round(1 - critical_errors / 3, 4) AS suite_pass_rate, critical_errors > 0 AS halt
FROM counts UNPIVOT (good FOR rule_name IN (COLUMNS(* EXCLUDE (total_count))))
