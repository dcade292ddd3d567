SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'category_id', count(*) - count(category_id)),
        ('not_null', 'category_name', count(*) - count(category_name)),
        ('unique', 'category_id', count(*) - count(DISTINCT [category_id]))
    ]) AS result
    FROM categories
)
