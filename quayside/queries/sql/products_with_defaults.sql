SELECT product_id, coalesce(p.product_name, 'Unknown') AS product_name,
       coalesce(p.category, 'Uncategorized') AS category,
       coalesce(price, 0) AS list_price, landed_on,
       (p.product_name IS NULL)::INTEGER + (p.category IS NULL)::INTEGER + (price IS NULL)::INTEGER AS filled_count
FROM (SELECT *, if(isnan(list_price), NULL, list_price) AS price FROM landed_products) p
