WITH measures AS (
    SELECT 'record_count' AS check_name, is_source, 1::DECIMAL(38, 2) AS amount FROM both_sides
    UNION ALL SELECT 'aggregate_sum_transaction_amount', is_source, transaction_amount FROM both_sides
    UNION ALL SELECT 'aggregate_sum_quantity', is_source, quantity FROM both_sides
    UNION ALL SELECT unnest(['record_count', 'aggregate_sum_transaction_amount', 'aggregate_sum_quantity']), true, 0
),
totals AS (
    SELECT check_name, coalesce(sum(amount) FILTER (is_source), 0) AS source_value,
           coalesce(sum(amount) FILTER (NOT is_source), 0) AS target_value,
           abs(source_value - target_value) AS difference,
           (100 * difference)::HUGEINT AS part, (100 * abs(source_value))::HUGEINT AS whole
    FROM measures GROUP BY check_name
),
checks AS (
    SELECT * EXCLUDE (part, whole),
           CASE WHEN check_name = 'record_count' THEN NULL WHEN part = 0 THEN 0
                WHEN whole > 0 THEN (2000000 * part + whole) // (2 * whole) / 10000 END AS difference_pct,
           part = 0 OR (check_name <> 'record_count' AND 1000 * part < whole) AS is_match
    FROM totals
)
SELECT *, if(bool_and(is_match) OVER (), 'PASS', 'FAIL') AS overall_status FROM checks
