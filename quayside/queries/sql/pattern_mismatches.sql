WITH counts(dataset, name, pattern, total_count, good) AS (
    SELECT 'landed_customers', 'email', '^[\w\.-]+@[\w\.-]+\.\w+$', count(*),
           count(*) FILTER (regexp_full_match(email, '[\pL\p{Nd}_.-]+@[\pL\p{Nd}_.-]+\.[\pL\p{Nd}_]+\n?'))
    FROM landed_customers
    UNION ALL
    SELECT 'landed_transactions', 'status', 'completed|pending|cancelled|refunded', count(*),
           count(*) FILTER (regexp_matches(status, '^(completed|pending|cancelled|refunded)'))
    FROM landed_transactions
    UNION ALL
    SELECT 'landed_transactions', 'transaction_id', '[0-9]{10,}$', count(*),
           count(*) FILTER (transaction_id >= 1000000000)
    FROM landed_transactions
)
SELECT dataset, 'regex_' || name AS rule_name, good = total_count AS passed, total_count - good AS failed_count,
       total_count, if(total_count = 0, 1, (20000 * good + total_count) // (2 * total_count) / 10000) AS pass_rate,
       'WARNING' AS severity,
       format('{} values in ''{}'' don''t match pattern ''{}''', failed_count, name, pattern) AS details
FROM counts
