-- Revenue per day, region and category.
SELECT transaction_date::DATE AS date, region, category, sum(total_revenue) AS daily_revenue,
       count(transaction_id) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
       sum(transaction_amount)::DOUBLE / count(transaction_amount) AS avg_order_value,
       max(total_revenue) AS max_order_value
FROM facts
GROUP BY ALL
