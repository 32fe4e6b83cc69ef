WITH visits AS (
    SELECT DISTINCT region, customer_id, transaction_date::DATE AS day,
           (min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS first_day
    FROM facts WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT d.region, date, count(DISTINCT customer_id) FILTER (first_day = date) AS new_customers,
       count(DISTINCT customer_id) FILTER (day = date) AS customers_1d,
       count(DISTINCT customer_id) FILTER (date - day < 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT region, day AS date FROM visits) d
JOIN visits v ON v.region IS NOT DISTINCT FROM d.region AND date - day BETWEEN 0 AND 27
GROUP BY d.region, date
