WITH judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no answer'
                   WHEN http_status NOT BETWEEN 200 AND 399 THEN 'refused with status ' || http_status
                   WHEN json_valid(payload) IS NOT TRUE THEN 'not valid JSON'
                   WHEN json_type(payload) NOT IN ('ARRAY', 'OBJECT') THEN 'neither an array nor an object'
              END AS reason
    FROM customer_api_responses
)
SELECT fetched_at::DATE AS fetch_date, endpoint, page_no, count(*) AS attempts,
       count(reason) AS failures, any_value(reason ORDER BY fetched_at DESC, response_id DESC) AS last_reason,
       bool_and(reason IS NOT NULL) AS is_missing
FROM judged
GROUP BY 1, 2, 3
HAVING failures > 0
