WITH periods AS (
    SELECT *, transaction_date::DATE AS date,
           lead(as_of) OVER (PARTITION BY transaction_id ORDER BY as_of) AS replaced_on
    FROM daily_states
),
known AS (
    SELECT d.landed_on, date, count(*) FILTER (holds) AS known_count,
           coalesce(sum(transaction_amount::DECIMAL(38, 2) * quantity) FILTER (holds), 0) AS known_revenue
    FROM (SELECT DISTINCT landed_on FROM landed_transactions) d
    JOIN periods ON as_of <= d.landed_on,
    LATERAL (SELECT coalesce(d.landed_on < replaced_on, true) AS holds)
    GROUP BY ALL
)
SELECT *, known_count - lag(known_count, 1, 0) OVER in_order AS count_change,
       known_revenue - lag(known_revenue, 1, 0) OVER in_order AS revenue_change
FROM known
WINDOW in_order AS (PARTITION BY date ORDER BY landed_on)
QUALIFY count_change <> 0 OR revenue_change <> 0
