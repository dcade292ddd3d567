WITH members AS (
    SELECT *, regexp_replace(phone, '\D', '', 'g') AS digits
    FROM cleaned_customers JOIN customer_identity_groups USING (customer_id)
), judged AS (
    SELECT *,
        email LIKE '%@%' AND count(DISTINCT customer_id) OVER (PARTITION BY email) <= 20
            AS email_counts,
        length(digits) >= 7 AND count(DISTINCT customer_id) OVER (PARTITION BY digits) <= 20
            AS phone_counts,
        row_number() OVER (
            PARTITION BY group_id
            ORDER BY list_count([street, city, state, zip_code]) DESC, customer_id DESC,
                street, city, state, zip_code
        ) = 1 AS has_address
    FROM members
), ordered AS (
    SELECT group_id, count(*) AS orders
    FROM accepted_orders JOIN customer_identity_groups USING (customer_id)
    GROUP BY ALL
)
SELECT group_id AS master_id, count(DISTINCT customer_id) AS id_count,
    first(first_name ORDER BY customer_id DESC, first_name) FILTER (first_name <> '') AS first_name,
    first(last_name ORDER BY customer_id DESC, last_name) FILTER (last_name <> '') AS last_name,
    first(email ORDER BY customer_id DESC, email) FILTER (email_counts) AS email,
    first(phone ORDER BY customer_id DESC, phone) FILTER (phone_counts) AS phone,
    min(street) FILTER (has_address) AS street, min(city) FILTER (has_address) AS city,
    min(state) FILTER (has_address) AS state, min(zip_code) FILTER (has_address) AS zip_code,
    coalesce(min(orders), 0) AS order_count
FROM judged LEFT JOIN ordered USING (group_id)
GROUP BY group_id
