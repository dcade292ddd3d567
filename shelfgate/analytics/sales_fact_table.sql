SELECT order_id, item_id, product_id, order_day, customer_id, store_id,
    product_name, brand_name, category_name, store_name, quantity, amount::DOUBLE AS sale_amount
FROM accepted_lines
LEFT JOIN accepted_orders USING (order_id)
LEFT JOIN (
    SELECT * REPLACE ($title(product_name) AS product_name) FROM accepted_products
) USING (product_id)
LEFT JOIN (SELECT brand_id, $title(brand_name) AS brand_name FROM accepted_brands) USING (brand_id)
LEFT JOIN (
    SELECT category_id, $title(category_name) AS category_name FROM accepted_categories
) USING (category_id)
LEFT JOIN (SELECT store_id, $title(store_name) AS store_name FROM accepted_stores) USING (store_id)
