WITH runs(run_ts, sees_until) AS (
    VALUES (TIMESTAMP '2024-03-01 06:00:00', DATE '2024-03-01'), (TIMESTAMP '2024-04-05 06:00:00', DATE 'infinity')
), sales AS (
    SELECT run_ts, t.* FROM runs JOIN landed_transactions t ON landed_on <= sees_until
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, transaction_id
        ORDER BY updated_at DESC NULLS LAST, landed_on DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST
    ) = 1
), buyers AS (
    SELECT run_ts, customer_id, nullif(c.region, '') AS region FROM runs JOIN landed_customers c ON landed_on <= sees_until
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, customer_id ORDER BY landed_on DESC, customer_name DESC NULLS LAST, c.region DESC NULLS LAST
    ) = 1
), articles AS (
    SELECT run_ts, product_id, category FROM runs JOIN landed_products ON landed_on <= sees_until
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, product_id ORDER BY landed_on DESC, product_name DESC NULLS LAST, category DESC NULLS LAST
    ) = 1
), per_day AS (
    SELECT run_ts, region, count(*) AS sale_count, sum(transaction_amount::DECIMAL(38, 2) * quantity) AS revenue
    FROM sales LEFT JOIN buyers USING (run_ts, customer_id) LEFT JOIN articles USING (run_ts, product_id)
    GROUP BY run_ts, transaction_date::DATE, region, category
)
SELECT unnest(['FACT_TRANSACTIONS', 'AGG_DAILY_REVENUE']) AS table_name, run_ts, region,
       unnest([sum(sale_count)::BIGINT, count(*)]) AS row_count, coalesce(sum(revenue), 0) AS revenue
FROM per_day
GROUP BY run_ts, region
