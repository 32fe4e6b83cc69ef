WITH landed AS (SELECT *, landed_on < DATE '2024-03-01' AS is_history FROM landed_transactions),
gaps AS (
    FROM (SELECT is_history, COLUMNS(* EXCLUDE (is_history)) IS NULL FROM landed)
    UNPIVOT (is_broken FOR column_name IN (COLUMNS(* EXCLUDE (is_history))))
),
numbers AS (
    FROM (SELECT is_history, transaction_amount, quantity::DECIMAL(18, 2) AS quantity FROM landed)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (transaction_amount, quantity))
),
bounds AS (
    SELECT column_name, list(number ORDER BY number)[(count(*) + 199) // 200] AS min_val,
           list(number ORDER BY number)[(199 * count(*) + 199) // 200] AS max_val
    FROM numbers WHERE is_history AND number IS NOT NULL GROUP BY column_name
),
tested AS (
    SELECT 'not_null' AS rule_type, * FROM gaps
    UNION ALL BY NAME
    SELECT 'range' AS rule_type, *, number NOT BETWEEN min_val AND max_val AS is_broken
    FROM numbers JOIN bounds USING (column_name)
)
SELECT column_name, rule_type, min_val, max_val, count(*) FILTER (is_broken AND is_history) AS history_failed,
       count(*) FILTER (is_broken AND NOT is_history) AS test_failed, count(*) FILTER (NOT is_history) AS test_count,
       50 * test_failed <= test_count AS holds
FROM tested
GROUP BY column_name, rule_type, min_val, max_val
HAVING bool_or(is_history) AND (rule_type = 'range' OR 100 * history_failed <= count(*) FILTER (is_history))
