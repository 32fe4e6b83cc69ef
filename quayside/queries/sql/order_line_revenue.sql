WITH lines AS (
    SELECT l_orderkey, l_partkey, if(isfinite(l_extendedprice), l_extendedprice, NULL) AS price,
           if(isfinite(l_quantity), l_quantity, NULL) AS units, price::VARCHAR::DECIMAL(38, 2) AS amount,
           amount * trunc(units)::BIGINT AS revenue
    FROM lineitem
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_shipdate DESC NULLS LAST, l_partkey DESC NULLS LAST, price DESC NULLS LAST, units DESC NULLS LAST
    ) = 1
)
SELECT o_orderdate::DATE AS date, r_name AS region, p_type AS category, sum(revenue) AS daily_revenue,
       count(*) AS transaction_count, count(DISTINCT o_custkey) AS unique_customers,
       sum(amount)::DOUBLE / count(amount) AS avg_order_value, max(revenue) AS max_order_value
FROM lines
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
LEFT JOIN part ON l_partkey = p_partkey
GROUP BY 1, 2, 3
