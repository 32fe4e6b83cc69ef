WITH known AS (
    SELECT transaction_id, landed_on,
           (SELECT min(landed_on) FROM landed_customers c WHERE c.customer_id = s.customer_id) AS customer_day,
           (SELECT min(landed_on) FROM landed_products p WHERE p.product_id = s.product_id) AS product_day
    FROM current_sales s
)
SELECT transaction_id, landed_on,
       CASE WHEN customer_day <= landed_on THEN 'product' WHEN product_day <= landed_on THEN 'customer' ELSE 'both' END
           AS waiting_for,
       CASE WHEN customer_day >= product_day THEN customer_day WHEN customer_day < product_day THEN product_day END
           AS released_on,
       (released_on - landed_on)::INTEGER AS days_waited
FROM known
WHERE released_on IS NULL OR released_on > landed_on
