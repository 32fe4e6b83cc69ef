-- The latest landed row of each customer.
SELECT * FROM landed_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY landed_on DESC, customer_name DESC NULLS LAST, region DESC NULLS LAST, email DESC NULLS LAST,
             phone DESC NULLS LAST, merged_into DESC NULLS LAST
) = 1
