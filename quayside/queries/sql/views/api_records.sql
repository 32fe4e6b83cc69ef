-- The JSON objects that successful API responses hold.
SELECT response_id, fetched_at, is_page, position, record,
       CASE WHEN json_type(record, '$.customer_id') IN ('BIGINT', 'UBIGINT')
              OR (json_type(record, '$.customer_id') = 'VARCHAR'
                  AND regexp_full_match(record ->> 'customer_id', '[0-9]+'))
            THEN try_cast(record ->> 'customer_id' AS BIGINT) END AS customer_id
FROM (
    SELECT *, unnest(elements) AS record, generate_subscripts(elements, 1) AS position
    FROM (
        SELECT response_id, fetched_at, json_type(document) = 'ARRAY' AS is_page,
               if(is_page, json_extract(document, '$[*]'), [document]) AS elements
        FROM (SELECT *, try_cast(payload AS JSON) AS document FROM customer_api_responses)
        WHERE http_status BETWEEN 200 AND 399
    )
)
WHERE json_type(record) = 'OBJECT'
