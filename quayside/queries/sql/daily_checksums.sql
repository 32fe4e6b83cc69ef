WITH hashed AS (
    SELECT *, ('0x' || md5(concat(
        transaction_id, '|', customer_id, '|', product_id, '|', (transaction_amount::DECIMAL(38, 2) * 100)::BIGINT, '|',
        quantity, '|', epoch_us(transaction_date)
    ))[:15])::BIGINT AS row_hash
    FROM both_sides
)
SELECT transaction_date::DATE AS date, coalesce(sum(row_hash) FILTER (is_source), 0)::DECIMAL(38, 0) AS source_checksum,
       coalesce(sum(row_hash) FILTER (NOT is_source), 0)::DECIMAL(38, 0) AS target_checksum,
       source_checksum = target_checksum AS is_match
FROM hashed
GROUP BY 1
