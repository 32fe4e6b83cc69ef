WITH kinds(kind, names) AS (
    VALUES ('number', ['transaction_id', 'customer_id', 'product_id', 'transaction_amount', 'quantity']),
           ('time', ['transaction_date', 'updated_at', 'landed_on']),
           ('text', ['status', 'channel', 'note'])
),
frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM landed_transactions) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n), 0) AS top_count,
       min(if(kind = 'number', cell, NULL)::DECIMAL(38, 2)) AS min_number,
       max(if(kind = 'number', cell, NULL)::DECIMAL(38, 2)) AS max_number,
       min(if(kind = 'time', cell, NULL)::TIMESTAMP) AS min_time,
       max(if(kind = 'time', cell, NULL)::TIMESTAMP) AS max_time,
       if(kind = 'text', max(length(cell)), NULL)::INTEGER AS max_length,
       if(kind = 'text', coalesce(sum(n) FILTER (cell <> trim(cell, ' ')), 0), NULL)::BIGINT AS padded_count
FROM (SELECT kind, unnest(names) AS column_name, (SELECT count(*) FROM landed_transactions) AS row_count FROM kinds)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, kind, row_count
