SELECT response_id, customer_id, record ->> 'customer_name' AS customer_name, record ->> 'region' AS region,
       record ->> 'email' AS email, record ->> '$.address.city' AS address_city, fetched_at::DATE AS landed_on
FROM api_records
