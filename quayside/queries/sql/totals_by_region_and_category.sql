SELECT region, category, count(*) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_revenue), 0) AS revenue
FROM facts
GROUP BY ALL
