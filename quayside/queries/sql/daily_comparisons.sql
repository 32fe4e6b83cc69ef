WITH totals AS (
    SELECT transaction_date::DATE AS date, count(*) FILTER (is_source) AS source_count,
           count(*) FILTER (NOT is_source) AS target_count,
           coalesce(sum(transaction_amount) FILTER (is_source), 0) AS source_sum,
           coalesce(sum(transaction_amount) FILTER (NOT is_source), 0) AS target_sum,
           (100 * abs(source_sum - target_sum))::HUGEINT AS part, (100 * abs(source_sum))::HUGEINT AS whole
    FROM both_sides GROUP BY 1
)
SELECT * EXCLUDE (part, whole),
       CASE WHEN part = 0 THEN 0 WHEN whole > 0 THEN (2000000 * part + whole) // (2 * whole) / 10000 END
           AS difference_pct,
       if(source_count = target_count AND (part = 0 OR 1000 * part < whole), 'PASS', 'FAIL') AS status
FROM totals
