WITH RECURSIVE contacts AS (
    SELECT customer_id, contact
    FROM (
        SELECT customer_id, lower($strip(email)) AS contact FROM customers WHERE email LIKE '%@%'
        UNION
        SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS digits
        FROM customers WHERE length(digits) >= 7
    )
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
