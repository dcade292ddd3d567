SELECT result[1] AS rule, result[2] AS column_name, result[3] AS violations, row_count,
    max(result[3]) OVER () = 0 AS table_passed
FROM (
    SELECT count(*) AS row_count, unnest([
        ('not_empty', '*', (count(*) = 0)::BIGINT),
        ('not_null', 'brand_id', count(*) - count(brand_id)),
        ('not_null', 'brand_name', count(*) - count(brand_name)),
        ('unique', 'brand_id', count(*) - count(DISTINCT [brand_id]))
    ]) AS result
    FROM brands
)
