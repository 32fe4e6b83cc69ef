SELECT customer_id, record ->> 'customer_name' AS customer_name, record ->> 'region' AS region,
       record ->> 'email' AS email, fetched_at, response_id
FROM api_records
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
