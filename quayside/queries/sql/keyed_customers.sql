WITH seen AS (
    SELECT customer_id, min(landed_on) AS first_seen
    FROM (SELECT customer_id, landed_on FROM landed_transactions
        UNION SELECT customer_id, landed_on FROM landed_customers)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY first_seen, customer_id) AS customer_key, customer_id, customer_name, region,
       landed_on IS NULL AS is_inferred, first_seen
FROM seen LEFT JOIN current_customers USING (customer_id)
