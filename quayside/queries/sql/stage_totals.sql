WITH distinct_rows AS (
    SELECT * REPLACE (trim(status, ' ') AS status, trim(channel, ' ') AS channel, trim(note, ' ') AS note),
           count(*) AS copies
    FROM landed_transactions GROUP BY ALL
),
fates AS (
    SELECT *, CASE WHEN row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC NULLS LAST, landed_on DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 transaction_amount DESC NULLS LAST
    ) > 1 THEN 'superseded'
    WHEN transaction_id IS NULL OR transaction_amount NOT BETWEEN 0 AND 1000000 THEN 'rejected'
    ELSE 'published' END AS fate
    FROM distinct_rows
)
SELECT landed_on, sum(copies)::BIGINT AS landed_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'published') AS published_rows,
       coalesce(sum(transaction_amount::DECIMAL(38, 2) * copies), 0) AS landed_amount,
       coalesce(sum(transaction_amount) FILTER (fate = 'published'), 0) AS published_amount
FROM fates
GROUP BY landed_on
