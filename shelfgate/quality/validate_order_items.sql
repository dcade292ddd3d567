SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'order_id', count(*) - count(order_id)),
        ('not_null', 'item_id', count(*) - count(item_id)),
        ('not_null', 'product_id', count(*) - count(product_id)),
        ('not_null', 'quantity', count(*) - count(quantity)),
        ('not_null', 'list_price', count(*) - count(list_price)),
        ('not_null', 'discount', count(*) - count(discount)),
        ('range', 'quantity', count(*) FILTER (quantity <= 0)),
        ('range', 'list_price', count(*) FILTER (list_price < 0)),
        ('range', 'discount', count(*) FILTER (discount NOT BETWEEN 0 AND 1))
    ]) AS result
    FROM typed_lines
)
