WITH judged (table_name, id, whole_row, fault) AS (
    SELECT 'brands', brand_id, to_json(t), if(brand_id || brand_name IS NULL, 'null_value', NULL)
    FROM brands t
    UNION ALL
    SELECT 'categories', category_id, to_json(t),
        if(category_id || category_name IS NULL, 'null_value', NULL)
    FROM categories t
    UNION ALL
    SELECT 'products', product_id, to_json(t),
        if(product_id || product_name || brand_id || category_id IS NULL, 'null_value', NULL)
    FROM products t
    UNION ALL
    SELECT 'stores', store_id, to_json(t), if(store_id || store_name IS NULL, 'null_value', NULL)
    FROM stores t
    UNION ALL
    SELECT 'staffs', staff_id, to_json(t),
        CASE WHEN staff_id || first_name || last_name || email IS NULL THEN 'null_value'
            WHEN email NOT LIKE '%@%' THEN 'bad_email' END
    FROM staffs t
    UNION ALL
    SELECT 'customers', customer_id, to_json(t),
        CASE WHEN customer_id || first_name || last_name || email IS NULL THEN 'null_value'
            WHEN email NOT LIKE '%@%' THEN 'bad_email' END
    FROM customers t
    UNION ALL
    SELECT 'customer_orders', order_id, to_json(t),
        if(order_id || customer_id || order_status || order_date IS NULL, 'null_value', NULL)
    FROM customer_orders t
    UNION ALL
    SELECT 'stocks', row_number() OVER (), NULL,
        CASE WHEN store_id || product_id || quantity IS NULL THEN 'null_value'
            WHEN quantity < 0 THEN 'out_of_range' END
    FROM typed_stocks
    UNION ALL
    SELECT 'order_items', row_number() OVER (), NULL,
        CASE WHEN order_id || item_id || product_id || amount IS NULL THEN 'null_value'
            WHEN quantity <= 0 OR list_price < 0 OR discount NOT BETWEEN 0 AND 1
            THEN 'out_of_range' END
    FROM typed_lines
)
SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT table_name,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT whole_row) OVER same_id > 1 THEN 'conflicting_id'
            WHEN row_number() OVER same_id > 1 THEN 'repeat'
            ELSE 'accepted' END AS outcome
    FROM judged
    WINDOW same_id AS (PARTITION BY table_name, id, fault)
)
GROUP BY ALL
