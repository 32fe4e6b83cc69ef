-- Each current sale with its customer, product and revenue.
SELECT s.transaction_id, s.customer_id, s.product_id, c.customer_name, p.product_name, p.category,
       s.transaction_amount, s.quantity, s.transaction_date, nullif(c.region, '') AS region,
       s.transaction_amount::DECIMAL(38, 2) * s.quantity AS total_revenue
FROM current_sales s
LEFT JOIN current_customers c ON s.customer_id = c.customer_id
LEFT JOIN current_products p ON s.product_id = p.product_id
