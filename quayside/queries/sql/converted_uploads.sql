SELECT t.*, concat_ws(',',
    CASE WHEN t.transaction_id IS NULL AND trim(r.transaction_id, ' ') <> '' THEN 'transaction_id' END,
    CASE WHEN t.customer_id IS NULL AND trim(r.customer_id, ' ') <> '' THEN 'customer_id' END,
    CASE WHEN t.product_id IS NULL AND trim(r.product_id, ' ') <> '' THEN 'product_id' END,
    CASE WHEN t.transaction_amount IS NULL AND trim(r.transaction_amount, ' ') <> '' THEN 'transaction_amount' END,
    CASE WHEN t.quantity IS NULL AND trim(r.quantity, ' ') <> '' THEN 'quantity' END,
    CASE WHEN t.transaction_date IS NULL AND trim(r.transaction_date, ' ') <> '' THEN 'transaction_date' END,
    CASE WHEN t.updated_at IS NULL AND trim(r.updated_at, ' ') <> '' THEN 'updated_at' END
) AS failed_columns
FROM typed_uploads t JOIN transaction_text_rows r USING (row_id)
