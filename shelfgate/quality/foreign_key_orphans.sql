WITH links (child_table, child_column, child_rows, null_rows, orphans) AS (
    SELECT 'products', 'brand_id', count(*), count(*) - count(brand_id),
        list(brand_id) FILTER ((brand_id IN (SELECT brand_id FROM brands)) IS NOT TRUE)
    FROM products
    UNION ALL
    SELECT 'products', 'category_id', count(*), count(*) - count(category_id),
        list(category_id) FILTER ((category_id IN (SELECT category_id FROM categories)) IS NOT TRUE)
    FROM products
    UNION ALL
    SELECT 'stocks', 'store_id', count(*), count(*) - count(store_id),
        list(store_id) FILTER ((store_id IN (SELECT store_id FROM stores)) IS NOT TRUE)
    FROM stocks
    UNION ALL
    SELECT 'stocks', 'product_id', count(*), count(*) - count(product_id),
        list(product_id) FILTER ((product_id IN (SELECT product_id FROM products)) IS NOT TRUE)
    FROM stocks
    UNION ALL
    SELECT 'staffs', 'store_id', count(*), count(*) - count(store_id),
        list(store_id) FILTER ((store_id IN (SELECT store_id FROM stores)) IS NOT TRUE)
    FROM staffs
    UNION ALL
    SELECT 'staffs', 'manager_id', count(*), count(*) - count(manager_id),
        list(manager_id) FILTER ((manager_id IN (SELECT staff_id FROM staffs)) IS NOT TRUE)
    FROM staffs
    UNION ALL
    SELECT 'customer_orders', 'customer_id', count(*), count(*) - count(customer_id),
        list(customer_id) FILTER ((customer_id IN (SELECT customer_id FROM customers)) IS NOT TRUE)
    FROM customer_orders
    UNION ALL
    SELECT 'customer_orders', 'store_id', count(*), count(*) - count(store_id),
        list(store_id) FILTER ((store_id IN (SELECT store_id FROM stores)) IS NOT TRUE)
    FROM customer_orders
    UNION ALL
    SELECT 'customer_orders', 'staff_id', count(*), count(*) - count(staff_id),
        list(staff_id) FILTER ((staff_id IN (SELECT staff_id FROM staffs)) IS NOT TRUE)
    FROM customer_orders
    UNION ALL
    SELECT 'order_items', 'order_id', count(*), count(*) - count(order_id),
        list(order_id) FILTER ((order_id IN (SELECT order_id FROM customer_orders)) IS NOT TRUE)
    FROM order_items
    UNION ALL
    SELECT 'order_items', 'product_id', count(*), count(*) - count(product_id),
        list(product_id) FILTER ((product_id IN (SELECT product_id FROM products)) IS NOT TRUE)
    FROM order_items
)
SELECT * EXCLUDE (orphans), coalesce(list_count(orphans), 0) AS orphan_rows,
    coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys
FROM links
