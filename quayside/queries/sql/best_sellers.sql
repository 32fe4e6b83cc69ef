WITH totals AS (
    SELECT region, date_trunc('month', transaction_date)::DATE AS month_start, product_id, product_name,
           sum(total_revenue) AS revenue, sum(quantity)::BIGINT AS units
    FROM facts
    WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND total_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT region, month_start,
       (row_number() OVER (PARTITION BY region, month_start ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
       product_id, product_name, revenue, units
FROM totals
QUALIFY rank_no <= 10
