-- The current customers in standard form.
SELECT customer_id, landed_on,
       nullif(trim(regexp_replace(customer_name, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS customer_name,
       nullif(upper(trim(regexp_replace(region, '[ \t\r\n\xA0]+', ' ', 'g'), ' ')), '') AS region,
       nullif(lower(trim(regexp_replace(email, '[ \t\r\n\xA0]+', ' ', 'g'), ' ')), '') AS email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
FROM current_customers
