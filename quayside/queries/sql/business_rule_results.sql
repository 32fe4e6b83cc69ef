WITH counts(rule_name, severity, total_count, good) AS (
    SELECT 'updated_after_sale', 'ERROR', count(*), count(*) FILTER (updated_at >= transaction_date)
    FROM landed_transactions
    UNION ALL
    SELECT 'revenue_within_limit', 'ERROR', count(*),
           count(*) FILTER (transaction_amount::DECIMAL(38, 2) * quantity <= 1000000)
    FROM landed_transactions
    UNION ALL
    SELECT 'negative_only_if_refunded', 'WARNING', count(*),
           count(*) FILTER (transaction_amount >= 0 OR status = 'refunded')
    FROM landed_transactions
)
SELECT rule_name, good = total_count AS passed, total_count - good AS failed_count, total_count,
       if(total_count = 0, 1, (20000 * good + total_count) // (2 * total_count) / 10000) AS pass_rate, severity
FROM counts
