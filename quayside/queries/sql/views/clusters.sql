-- Each current customer's cluster of accounts with shared contacts.
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT customer_id, lower(trim(email, ' ')) AS contact FROM current_customers WHERE contains(email, '@')
        UNION ALL
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
        FROM current_customers WHERE length(digits) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.member JOIN contacts b ON a.contact = b.contact
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
