SELECT transaction_id, count(*) AS row_count, count(DISTINCT [updated_at]) AS version_count,
       count(DISTINCT (customer_id, product_id, transaction_amount, quantity, transaction_date, updated_at))
           AS content_count,
       count(DISTINCT landed_on) AS day_count,
       CASE WHEN content_count = 1 THEN 'repeat' WHEN content_count > version_count
           THEN 'conflict' ELSE 'versions' END AS kind
FROM landed_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
