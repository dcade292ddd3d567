WITH counted AS (
    SELECT 'brands' AS table_name, count(*) AS row_count,
        count(*) FILTER (brand_id || brand_name IS NULL) AS not_null,
        count(*) - count(DISTINCT [brand_id]) AS unique_id
    FROM cleaned_brands
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, count(*) AS row_count,
        count(*) FILTER (category_id || category_name IS NULL) AS not_null,
        count(*) - count(DISTINCT [category_id]) AS unique_id
    FROM cleaned_categories
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count,
        count(*) FILTER (product_id || product_name || list_price IS NULL) AS not_null,
        count(*) - count(DISTINCT [product_id]) AS unique_id,
        count(*) FILTER (list_price <= 0) AS price_range
    FROM cleaned_products
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS row_count,
        count(*) FILTER (store_id || store_name IS NULL) AS not_null,
        count(*) - count(DISTINCT [store_id]) AS unique_id
    FROM cleaned_stores
    UNION ALL BY NAME
    SELECT 'staffs' AS table_name, count(*) AS row_count,
        count(*) FILTER (staff_id || first_name || last_name || email IS NULL) AS not_null,
        count(*) - count(DISTINCT [staff_id]) AS unique_id,
        count(*) - count(DISTINCT [email]) AS unique_email
    FROM cleaned_staffs
    UNION ALL BY NAME
    SELECT 'stocks' AS table_name, count(*) AS row_count,
        count(*) FILTER (store_id || product_id || quantity IS NULL) AS not_null,
        count(*) FILTER (quantity < 0) AS quantity_range
    FROM typed_stocks
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM customers WHERE COLUMNS(*) IS NOT NULL) AS not_null,
        count(*) - count(DISTINCT [customer_id]) AS unique_id
    FROM cleaned_customers
    UNION ALL BY NAME
    SELECT 'customer_orders' AS table_name, count(*) AS row_count,
        count(*) FILTER (order_id || customer_id || order_status IS NULL) AS not_null,
        count(*) - count(DISTINCT [order_id]) AS unique_id
    FROM cleaned_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count,
        count(*) FILTER (order_id || item_id || product_id || quantity IS NULL) AS not_null,
        count(*) FILTER (quantity <= 0) AS quantity_range,
        count(*) FILTER (list_price <= 0) AS price_range
    FROM cleaned_lines
)
SELECT table_name, rule, violations, row_count,
    max(violations) OVER (PARTITION BY table_name) = 0 AS published
FROM counted
UNPIVOT (violations FOR rule IN (not_null, unique_id, unique_email, quantity_range, price_range))
