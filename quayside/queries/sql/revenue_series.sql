WITH daily AS (
    SELECT region, transaction_date::DATE AS day, sum(total_revenue) AS amount
    FROM facts WHERE transaction_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY))::DATE AS date
    FROM daily
)
SELECT region, date, coalesce(sum(amount) FILTER (day = date), 0) AS revenue,
       coalesce(sum(amount) FILTER (date - day BETWEEN 0 AND 6), 0) AS revenue_7d,
       coalesce(sum(amount) FILTER (day BETWEEN date_trunc('month', date) AND date), 0) AS month_to_date,
       revenue - coalesce(sum(amount) FILTER (date - day = 7), 0) AS week_change
FROM daily, calendar
GROUP BY region, date
