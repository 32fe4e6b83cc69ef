WITH snapshots AS (
    SELECT * FROM (SELECT * REPLACE (if(isnan(list_price), NULL, list_price) AS list_price) FROM landed_products)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, landed_on
        ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, list_price DESC NULLS LAST
    ) = 1
),
carried AS (
    SELECT * REPLACE ((SELECT min(p.landed_on) FROM landed_products p WHERE p.landed_on > s.landed_on) AS landed_on)
    FROM snapshots s
)
SELECT landed_on, product_id,
       CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       n.product_name, n.category, n.list_price,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN n.product_name IS DISTINCT FROM o.product_name THEN 'product_name' END,
           CASE WHEN n.category IS DISTINCT FROM o.category THEN 'category' END,
           CASE WHEN n.list_price IS DISTINCT FROM o.list_price THEN 'list_price' END
       ) END AS changed_columns
FROM snapshots n FULL JOIN carried o USING (landed_on, product_id)
WHERE landed_on IS NOT NULL AND changed_columns IS DISTINCT FROM ''
