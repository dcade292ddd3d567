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
), cells AS (
    SELECT table_name, column_name, whole_row ->> column_name AS value, count(*) AS times
    FROM (SELECT *, unnest(json_keys(whole_row)) AS column_name FROM stored)
    GROUP BY ALL
), declared (table_name, column_name) AS (
    SELECT 'brands', column_name FROM (DESCRIBE brands)
    UNION ALL SELECT 'categories', column_name FROM (DESCRIBE categories)
    UNION ALL SELECT 'products', column_name FROM (DESCRIBE products)
    UNION ALL SELECT 'stores', column_name FROM (DESCRIBE stores)
    UNION ALL SELECT 'staffs', column_name FROM (DESCRIBE staffs)
    UNION ALL SELECT 'stocks', column_name FROM (DESCRIBE stocks)
    UNION ALL SELECT 'customers', column_name FROM (DESCRIBE customers)
    UNION ALL SELECT 'customer_orders', column_name FROM (DESCRIBE customer_orders)
    UNION ALL SELECT 'order_items', column_name FROM (DESCRIBE order_items)
)
SELECT table_name, column_name, coalesce(sum(times), 0)::BIGINT AS row_count,
    coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(times) FILTER ($strip(value) = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count, max(length(value))::INT AS max_length,
    any_value(value ORDER BY times DESC, value) AS top_value,
    coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
