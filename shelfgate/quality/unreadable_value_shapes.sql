WITH lost (table_name, column_name, value) AS (
    SELECT 'products', 'model_year', model_year FROM products WHERE $whole(model_year) IS NULL
    UNION ALL
    SELECT 'products', 'list_price', list_price FROM products WHERE $number(list_price) IS NULL
    UNION ALL
    SELECT 'stocks', 'quantity', quantity FROM stocks WHERE $whole(quantity) IS NULL
    UNION ALL
    SELECT 'order_items', 'quantity', quantity FROM order_items WHERE $whole(quantity) IS NULL
    UNION ALL
    SELECT 'order_items', name, text
    FROM order_items UNPIVOT (text FOR name IN (list_price, discount))
    WHERE $number(text) IS NULL
    UNION ALL
    SELECT 'customer_orders', name, text
    FROM customer_orders UNPIVOT (text FOR name IN (order_date, required_date, shipped_date))
    WHERE $time(text) IS NULL
)
SELECT table_name, column_name,
    regexp_replace(regexp_replace(value, '\d+', '9', 'g'), '\pL+', 'a', 'g') AS shape,
    count(*) AS row_count, min(value) AS example
FROM lost
WHERE value IS NOT NULL
GROUP BY ALL
