-- The shops' uploads, with malformed values as nulls.
SELECT row_id,
       try_cast(regexp_extract(COLUMNS('^(transaction|customer|product)_id$'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
       try_cast(regexp_extract(transaction_amount, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 2))
           AS transaction_amount,
       try_cast(regexp_extract(quantity, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS quantity,
       try_cast(regexp_extract(
           COLUMNS('^(transaction_date|updated_at)$'), '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$',
           1
       ) AS TIMESTAMP)
FROM transaction_text_rows
