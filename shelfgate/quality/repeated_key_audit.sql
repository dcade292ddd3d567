WITH keyed (table_name, id_1, id_2, whole_row) AS (
    SELECT 'products', product_id, NULL, to_json(t) FROM products t
    UNION ALL SELECT 'customers', customer_id, NULL, to_json(t) FROM customers t
    UNION ALL SELECT 'customer_orders', order_id, NULL, to_json(t) FROM customer_orders t
    UNION ALL SELECT 'order_items', order_id, item_id, to_json(t) FROM order_items t
    WHERE item_id IS NOT NULL
    UNION ALL SELECT 'stocks', store_id, product_id, to_json(t) FROM stocks t
    WHERE product_id IS NOT NULL
)
SELECT table_name, id_1, id_2, count(*) AS row_count, count(DISTINCT whole_row) AS versions
FROM keyed
WHERE id_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
