WITH filled AS (
    SELECT * REPLACE (coalesce(quantity, 1) AS quantity, coalesce(updated_at, transaction_date) AS updated_at)
    FROM typed_uploads
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount BETWEEN 0 AND 1000000
)
SELECT * EXCLUDE (row_id), row_id FROM filled
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, row_id DESC) = 1
