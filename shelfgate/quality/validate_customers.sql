SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'first_name', count(*) - count(first_name)),
        ('not_null', 'last_name', count(*) - count(last_name)),
        ('not_null', 'email', count(*) - count(email)),
        ('unique', 'customer_id', count(*) - count(DISTINCT [customer_id])),
        ('has_at', 'email', count(*) FILTER (email NOT LIKE '%@%'))
    ]) AS result
    FROM customers
)
