SELECT grouping(month_start, region, category)::INTEGER AS total_level, month_start, region, category,
       sum(total_revenue) AS revenue, count(transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM facts)
GROUP BY CUBE (month_start, region, category)
HAVING count(*) > 0
