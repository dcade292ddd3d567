SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'order_id', count(*) - count(order_id)),
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'order_status', count(*) - count(order_status)),
        ('not_null', 'order_date', count(*) - count(order_date)),
        ('unique', 'order_id', count(*) - count(DISTINCT [order_id]))
    ]) AS result
    FROM customer_orders
)
