-- The latest landed row of each product.
SELECT * FROM landed_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY landed_on DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, list_price DESC NULLS LAST
) = 1
