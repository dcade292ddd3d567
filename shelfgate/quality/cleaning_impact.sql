WITH stored (table_name, whole_row) AS (
    SELECT 'brands', to_json(t) FROM brands t
    UNION ALL SELECT 'categories', to_json(t) FROM categories t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'stores', to_json(t) FROM stores t
    UNION ALL SELECT 'staffs', to_json(t) FROM staffs t
    UNION ALL SELECT 'stocks', to_json(t) FROM stocks t
    UNION ALL SELECT 'customers', to_json(t) FROM customers t
    UNION ALL SELECT 'customer_orders', to_json(t) FROM customer_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
), treated AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('brands', ['brand_name']),
        ('categories', ['category_name']),
        ('products', ['product_name', 'model_year', 'list_price']),
        ('stores', ['store_name', 'phone', 'email', 'street', 'city', 'state', 'zip_code']),
        ('staffs', ['first_name', 'last_name', 'email']),
        ('stocks', ['quantity']),
        ('customers', ['first_name', 'last_name', 'email']),
        ('customer_orders', ['order_status', 'order_date', 'required_date', 'shipped_date']),
        ('order_items', ['quantity', 'list_price', 'discount'])
    ) AS cleaners (table_name, names)
), cells AS (
    SELECT table_name, column_name, whole_row ->> column_name AS value,
        CASE WHEN ends_with(column_name, '_name') OR column_name IN ('street', 'city')
                THEN $title(value)
            WHEN column_name = 'email' THEN lower($strip(value))
            WHEN column_name IN ('state', 'order_status') THEN $upper(value)
            WHEN column_name IN ('phone', 'zip_code') THEN $strip(value) END AS text,
        CASE WHEN column_name IN ('quantity', 'model_year') THEN $whole(value)
            WHEN column_name IN ('list_price', 'discount') THEN $number(value) END AS number,
        CASE WHEN column_name = 'discount' AND number < 0 THEN 0
            WHEN column_name = 'discount' AND number > 1 THEN 1 ELSE number END AS clipped,
        CASE WHEN ends_with(column_name, '_date') THEN $time(value) END AS moment,
        coalesce(text, clipped::VARCHAR, moment::VARCHAR) AS cleaned
    FROM treated LEFT JOIN stored USING (table_name)
)
SELECT table_name, column_name, count(value) - count(cleaned) AS nulled_rows,
    count(*) FILTER (text <> value OR clipped <> number) AS changed_rows,
    count(DISTINCT value) AS distinct_before, count(DISTINCT cleaned) AS distinct_after
FROM cells
GROUP BY ALL
