WITH RECURSIVE ends(customer_id, surviving_id, hops) AS (
    SELECT customer_id, if(merged_into IS NULL, customer_id, NULL), if(merged_into IS NULL, 0, NULL)
    FROM current_customers
    WHERE merged_into IS NULL OR merged_into NOT IN (SELECT customer_id FROM current_customers)
    UNION ALL
    SELECT c.customer_id, surviving_id, hops + 1 FROM ends e JOIN current_customers c ON c.merged_into = e.customer_id
)
SELECT c.customer_id, surviving_id, hops,
       CASE WHEN hops = 0 THEN 'active' WHEN hops > 0 THEN 'merged'
            WHEN e.customer_id IS NULL THEN 'cycle' ELSE 'dangling' END AS outcome
FROM current_customers c LEFT JOIN ends e ON c.customer_id = e.customer_id
