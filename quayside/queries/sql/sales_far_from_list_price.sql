WITH priced AS (
    SELECT transaction_id, s.product_id, transaction_amount, list_price, p.landed_on AS listed_on
    FROM current_sales s JOIN landed_products p ON s.product_id = p.product_id AND p.landed_on <= transaction_date::DATE
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY p.landed_on DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, list_price DESC NULLS LAST
    ) = 1
)
SELECT *, transaction_amount::DOUBLE / nullif(list_price, 0) AS ratio
FROM priced
WHERE transaction_amount > 0 AND list_price > 0 AND isfinite(list_price)
  AND coalesce(transaction_amount::DECIMAL(30, 10) * 10 NOT BETWEEN try_cast(list_price AS DECIMAL(30, 10))
                                                                AND try_cast(list_price AS DECIMAL(30, 10)) * 100, true)
