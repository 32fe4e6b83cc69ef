WITH regions AS (
    SELECT * FROM landed_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, landed_on ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST
    ) = 1
),
categories AS (
    SELECT * FROM landed_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id, landed_on ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST
    ) = 1
)
SELECT transaction_id, transaction_date, transaction_amount::DECIMAL(38, 2) * quantity AS total_revenue,
       c.landed_on AS customer_snapshot, region AS region_at_sale, p.landed_on AS product_snapshot,
       category AS category_at_sale
FROM current_sales s
LEFT JOIN regions c ON s.customer_id = c.customer_id AND transaction_date::DATE >= c.landed_on
LEFT JOIN categories p ON s.product_id = p.product_id AND transaction_date::DATE >= p.landed_on
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY c.landed_on DESC, p.landed_on DESC) = 1
