WITH changes AS (
    SELECT *, (customer_id, product_id, transaction_amount, quantity, transaction_date) AS content
    FROM daily_states
    WHERE transaction_id IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY transaction_id ORDER BY as_of)
)
SELECT transaction_id, as_of AS landed_on,
       (row_number() OVER (PARTITION BY transaction_id ORDER BY as_of))::INTEGER AS change_no,
       if(change_no = 1, 'insert', 'update') AS action,
       customer_id, product_id, transaction_amount, quantity, transaction_date
FROM changes
