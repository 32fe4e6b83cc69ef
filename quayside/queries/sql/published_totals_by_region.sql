SELECT region, count(*) AS fact_rows, count(DISTINCT (transaction_date::DATE, category)) AS aggregate_rows,
       coalesce(sum(total_revenue), 0) AS fact_revenue, fact_revenue AS aggregate_revenue
FROM facts
WHERE transaction_id IS NOT NULL AND coalesce(transaction_amount BETWEEN 0 AND 1000000, true)
GROUP BY region
