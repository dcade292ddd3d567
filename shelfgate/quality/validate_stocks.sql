SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'store_id', count(*) - count(store_id)),
        ('not_null', 'product_id', count(*) - count(product_id)),
        ('not_null', 'quantity', count(*) - count(quantity)),
        ('range', 'quantity', count(*) FILTER (quantity < 0))
    ]) AS result
    FROM typed_stocks
)
