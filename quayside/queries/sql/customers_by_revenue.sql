WITH totals AS (
    SELECT customer_id, count(*) AS transaction_rows,
           coalesce(sum(transaction_amount::DECIMAL(38, 2) * quantity), 0) AS revenue,
           min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
    FROM current_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, row_number() OVER ranking AS rank_no, * EXCLUDE (customer_id),
       sum(revenue) OVER ranking AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
