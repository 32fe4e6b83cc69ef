WITH departed AS (
    SELECT customer_id, true AS is_departed FROM landed_customers
    GROUP BY customer_id HAVING max(landed_on) < DATE '2024-03-01'
), details AS (
    SELECT 'customers' AS dataset, customer_id, count(*) AS row_count,
           count(customer_name) + count(email) + count(phone) AS details_before
    FROM landed_customers GROUP BY ALL
    UNION ALL
    SELECT 'fact_transactions', customer_id, count(*), count(customer_name) FROM facts GROUP BY ALL
)
SELECT dataset, customer_id, coalesce(d.is_departed, false) AS is_departed, row_count, details_before,
       CASE WHEN d.is_departed THEN 0 ELSE details_before END AS details_after
FROM details LEFT JOIN departed d USING (customer_id)
