SELECT unnest(['analytics', 'bi']) AS warehouse, *
FROM (
    SELECT 'fact_transactions' AS table_name, count(*) AS row_count, coalesce(sum(total_revenue), 0) AS revenue
    FROM facts
    UNION ALL
    SELECT 'agg_daily_revenue', count(*), coalesce(sum(daily_revenue), 0) FROM daily_totals
)
