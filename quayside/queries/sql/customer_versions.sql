WITH snapshots AS (
    SELECT *, [customer_name, region, email] AS tracked FROM landed_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, landed_on
        ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST, email DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY landed_on)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, customer_name, region, email,
       landed_on AS valid_from, lead(landed_on) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY landed_on)
