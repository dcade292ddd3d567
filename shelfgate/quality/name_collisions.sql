WITH named (table_name, id, spelling) AS (
    SELECT 'brands', brand_id, brand_name FROM brands
    UNION ALL SELECT 'categories', category_id, category_name FROM categories
    UNION ALL SELECT 'products', product_id, product_name FROM products
    UNION ALL SELECT 'stores', store_id, store_name FROM stores
)
SELECT table_name, $title(spelling) AS name, count(DISTINCT id) AS id_count,
    count(DISTINCT spelling) AS spelling_count, min(id) AS first_id
FROM named
WHERE id IS NOT NULL AND spelling IS NOT NULL
GROUP BY ALL
HAVING id_count > 1
