SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'product_id', count(*) - count(product_id)),
        ('not_null', 'product_name', count(*) - count(product_name)),
        ('not_null', 'brand_id', count(*) - count(brand_id)),
        ('not_null', 'category_id', count(*) - count(category_id)),
        ('unique', 'product_id', count(*) - count(DISTINCT [product_id]))
    ]) AS result
    FROM products
)
