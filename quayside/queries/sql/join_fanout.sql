WITH joined AS (
    SELECT count(*) AS factor, max(transaction_amount::DECIMAL(38, 2) * quantity) AS once,
           sum(transaction_amount::DECIMAL(38, 2) * quantity) AS inflated
    FROM current_sales LEFT JOIN landed_customers USING (customer_id) LEFT JOIN landed_products USING (product_id)
    GROUP BY transaction_id
)
SELECT factor, count(*) AS transaction_rows, coalesce(sum(once), 0) AS true_revenue, sum(factor)::BIGINT AS joined_rows,
       coalesce(sum(inflated), 0) AS inflated_revenue
FROM joined
GROUP BY factor
