WITH paged AS (SELECT fetched_at::DATE AS fetch_date, record FROM api_records WHERE is_page),
days AS (
    SELECT fetch_date, count(*) AS total_records, lag(fetch_date) OVER (ORDER BY fetch_date) AS day_before
    FROM paged GROUP BY fetch_date
),
fields AS (
    SELECT fetch_date, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type) ELSE 'number' END AS kind,
           count(*) AS records
    FROM paged, json_each(record) AS field
    WHERE field.type <> 'NULL'
    GROUP BY ALL
)
SELECT d.fetch_date, field_name, kind,
       coalesce(sum(records) FILTER (f.fetch_date = d.fetch_date), 0)::BIGINT AS record_count, total_records,
       CASE WHEN day_before IS NULL THEN 'baseline' WHEN count(*) = 2 THEN 'kept'
            WHEN record_count = 0 THEN 'removed' ELSE 'added' END AS change
FROM days d JOIN fields f ON f.fetch_date IN (d.fetch_date, d.day_before)
GROUP BY d.fetch_date, day_before, total_records, field_name, kind
