WITH staged AS (
    SELECT 1 AS run_no, * FROM facts
    WHERE transaction_id IS NOT NULL AND coalesce(transaction_amount BETWEEN 0 AND 1000000, true)
    UNION ALL
    SELECT 2, * FROM facts
),
runs AS (
    SELECT r.run_no, count(s.run_no) AS staged_rows,
           (staged_rows > count(transaction_id))::BIGINT + (staged_rows > count(DISTINCT transaction_id))::BIGINT
               + (count(*) FILTER (transaction_amount NOT BETWEEN 0 AND 1000000) > 0)::BIGINT AS critical_errors,
           count(DISTINCT (transaction_date::DATE, region, category)) FILTER (s.run_no IS NOT NULL) AS aggregate_rows,
           coalesce(sum(total_revenue), 0) AS revenue
    FROM (VALUES (1), (2)) r(run_no) LEFT JOIN staged s ON r.run_no = s.run_no
    GROUP BY r.run_no
)
SELECT run.run_no, run.staged_rows, run.critical_errors, run.critical_errors = 0 AS published,
       live.staged_rows AS fact_rows, live.aggregate_rows, live.revenue
FROM runs run JOIN runs live ON live.run_no = if(run.critical_errors = 0, run.run_no, 1)
